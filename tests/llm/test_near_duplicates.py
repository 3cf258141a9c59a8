import random
import re

import numpy as np
import pyarrow as pa

from tierhouse.llm import near_duplicates as near
from tierhouse.llm.words import split_words, text_bytes


def word_sets(texts):
    out = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    return out


def brute_force(ids, texts, pct=85):
    sets, root = word_sets(texts), {i: i for i in ids if i is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(ids)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= pct * len(sets[a] | sets[b]) and None not in (ids[a], ids[b]):
                x, y = sorted((find(ids[a]), find(ids[b])))
                root[y] = x
    return [(i, len(s), None if i is None else find(i)) for i, s in zip(ids, sets)]


def made_up_texts(rng):
    """Made-up documents: families of copies with more and more changed words, and odd ones."""
    texts = []
    for _ in range(12):
        base = [rng.choice("the Of and ä tion übrig re.").strip() + str(rng.randrange(60)) for _ in range(rng.choice([6, 9, 40, 300]))]
        texts.append(" ".join(base))
        for k in range(rng.randrange(12)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40 + k // 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    return texts + ["", None, "one", "ONE", "one two three", "one  two\tthree", " ", " \n ", "a b c d e", "word " * 3000]


def check(spark, ids, texts):
    docs = spark.createDataFrame([(t, i, i) for i, t in zip(ids, texts)], "text string, doc_id long, component long")
    got = near.near_duplicates(docs).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(brute_force(ids, texts), key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_matches_brute_force(spark):
    texts = made_up_texts(random.Random(3))
    ids = list(range(100, 100 + len(texts)))
    random.Random(4).shuffle(ids)
    check(spark, ids, texts)


def test_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_DOCS", 3)
    texts = made_up_texts(random.Random(5))
    check(spark, list(range(len(texts))), texts)


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(map(tuple, near.near_duplicates(docs).collect()), key=str) == [(3, 2, 3, True)] * 2 + [(None, 2, None, True)] * 2
    assert near.near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_group_stays(spark):
    """Made-up rows that repeat an id, with the same text and with another, or have none."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(5, a), (5, b), (3, a), (7, c), (7, c), (None, c), (None, d), (None, d), (None, d + " end"), (None, ""), (None, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = near.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    got = [(r.doc_id, (r.text or "").removesuffix(" end")) for r in left.collect()]
    assert sorted(got, key=str) == sorted([(5, b), (3, a), (7, c), (None, d), (None, ""), (None, ""), (8, "")], key=str)
    assert near.drop_near_duplicates(docs.limit(0)).collect() == []


def test_sketch_fills_every_bin_and_estimates_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[500:2500]
    out = near.sketch(np.concatenate([a, b, pool[:1]]), np.array([0, 2000, 4000, 4001]), 512)
    assert (out != near.EMPTY).all()
    assert abs((out[0] == out[1]).mean() - 1500 / 2500) < 0.1


def test_words_match_a_regular_expression():
    texts = ["a b", "", None, "ÄB c  d\n", "x" * 700_000 + " y", "AbC abc"]
    data, offsets = text_bytes(pa.array(texts))
    w = split_words(data, offsets, fold_case=True)
    got = [[bytes(data[s:e]).decode() for s, e in zip(w.starts[a:b], w.ends[a:b])] for a, b in zip(w.offsets[:-1], w.offsets[1:])]
    assert got == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    h = w.hashes
    assert h[0] != h[1] and h[-1] == h[-2] and len(set(h.tolist())) == len(h) - 1


def test_columns_named_like_those_of_the_stage_survive(spark):
    text = "one two three four five six seven eight"
    docs = spark.createDataFrame([(1, text, 5, 6, 7), (2, text, 8, 9, 10), (3, "other", 1, 2, 3)], "doc_id long, text string, _row int, _dropped int, _id int")
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [(1, text, 5, 6, 7), (3, "other", 1, 2, 3)]
