import random
import re

import numpy as np

from tierhouse.llm.decontaminate import benchmark_overlap, drop_contaminated, index_documents
from tierhouse.llm.phrase_index import PhraseIndex, suffix_order
from tierhouse.llm.wavelet import WaveletMatrix


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, t in items:
            v = words(t)
            for k in range(max(len(v) - window + 1, min(len(v), 1))):
                p = v[k:k + window]
                for a in range(len(w) - len(p) + 1):
                    if w[a:a + len(p)] == p:
                        hit.update(range(a, a + len(p)))
                        found.add(str(item))
        out.append((i, len(w), sorted(hit), sorted(found)))
    return sorted(out, key=str)


def test_matches_brute_force(spark):
    rng = random.Random(7)
    text = lambda n, v: " ".join(rng.choice(["Der", "the", "é", "x1", "a-b"]) + str(rng.randrange(v)) for _ in range(n))
    items = [(k, text(rng.choice([3, 9, 10, 14, 40]), 30)) for k in range(15)] + [(90, ""), (91, None), (92, "!?"), (7, "again in seven")]
    docs = []
    for i in range(60):
        parts = [text(rng.randrange(30), 30)]
        for _ in range(rng.randrange(3)):
            w = words(rng.choice(items)[1])
            a = rng.randrange(len(w) + 1)
            parts += [", ".join(w[a:a + rng.randrange(5, 30)]).upper() if w and w[0].isascii() else " ".join(w), text(5, 30)]
        docs.append((i, " ".join(parts)))
    docs += [(100, None), (101, ""), (102, docs[5][1]), (102, docs[5][1]), (103, "x " * 5000), (None, "")]
    frame = spark.createDataFrame([(t, "clash", i) for i, t in docs], "text string, items string, doc_id long").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    index = index_documents(frame, shard_words=400)
    for block in (10**6, 50):
        got = [(r.doc_id, r.n_words, [k for s in r.spans for k in range(s.start, s.end)], r["items"])
               for r in benchmark_overlap(index, bench, block_chars=block).collect()]
        assert sorted(got, key=str) == brute_force(docs, items)
    assert all(not r.spans for r in benchmark_overlap(index, bench.limit(0)).collect())
    assert benchmark_overlap(index_documents(frame.limit(0)), bench).collect() == []


def test_only_contaminated_rows_are_dropped(spark):
    """Made-up rows that lack an id or share one with a contaminated row."""
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, f"so {passage} then"), (None, "clean"), (None, None), (4, passage), (4, "also clean"), (5, ""), (4, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_contaminated(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(None, "clean"), (None, None), (4, "also clean"), (5, "")], key=str)


def test_suffix_order_and_wavelet_matrix():
    rng = np.random.default_rng(2)
    for top in (2, 5, 1000):
        v = rng.integers(0, top, 3000)
        v[1000:2000] = v[:1000]
        order = suffix_order(v)
        assert order.tolist() == sorted(range(len(v)), key=lambda i: v[i:].tolist())
        m = WaveletMatrix.from_bytes(WaveletMatrix.build(v.astype(np.uint32)).to_bytes(), len(v))
        at = rng.integers(0, len(v), 200)
        assert (m.values() == v).all() and (m.access(at) == v[at]).all()
        assert m.rank(v[at], at).tolist() == [int((v[:a] == v[a]).sum()) for a in at]
        assert m.select(int(v[5])).tolist() == np.flatnonzero(v == v[5]).tolist()
        assert m.select(1 << 20).tolist() == []


def test_phrases_in_a_huge_vocabulary():
    """Three million different words in one shard."""
    rng = np.random.default_rng(5)
    hashes = rng.permutation(np.arange(3_000_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    index = PhraseIndex.build(hashes, np.array([0, len(hashes)]))
    starts = rng.integers(0, len(hashes) - 10, 500)
    phrase, position = index.find(hashes[starts[:, None] + np.arange(10)])
    assert sorted(zip(phrase, position)) == list(enumerate(starts))


def test_suffix_order_with_large_numbers():
    for largest in (5, 2**21 + 9, 2**33):
        codes = np.random.default_rng(largest).choice([0, 1, largest - 1, largest], 300)
        assert list(suffix_order(codes)) == sorted(range(300), key=lambda i: codes[i:].tolist())
