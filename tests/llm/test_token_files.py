import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tierhouse.llm import token_files as tf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts full of rare white space, joined marks and special strings."""
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\n\n ", "\t", " ", " ", "　", "\x85", "\x1c", "é", "à", " a", "the", " The", "don't", "'ll", "123", "ß!",
             "日本", "\U0001f600", "<|endoftext|>", " <|endoftext|> ", "x" * 1200, "é", "...", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)] + ["", None, " ", "a " * 50_000]


def test_encoder_equals_the_library():
    texts = odd_texts()
    ids, offsets = tf.WordEncoder(PATH).encode(pa.array(texts))
    expected = Tokenizer.from_file(PATH).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [e.ids for e in expected]


def test_words_beside_punctuation_equal_the_library(tmp_path):
    rng = random.Random(3)  # made-up words
    parts = [" ", " ", " ", "a", "the", "É", "é", "ß", "ÿ", "×", "÷", "ª", "ő", "я", "e\u0301", "7", ",", ".", "!", "'", "'s", "'re", "-", "_", "|", "<",
             "<|endoftext|>", "\n", "\xa0", "tree", "wow!"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(5000)]
    library = Tokenizer.from_file(PATH)
    changed = Tokenizer.from_file(PATH)
    changed.add_tokens(["tree", "wow!"])
    changed.save(str(tmp_path / "added.json"))
    for path, tokenizer in [(PATH, library), (str(tmp_path / "added.json"), changed)]:
        ids, offsets = tf.WordEncoder(path).encode(pa.array(texts))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [e.ids for e in expected]


def test_punctuation_does_not_make_a_word_new():
    encoder = tf.WordEncoder(PATH)
    encoder.encode(pa.array([" house été"]))
    known = len(encoder.keys)
    encoder.encode(pa.array([" house, été, house, été,"]))
    assert len(encoder.keys) == known + 1  # the comma


def test_round_trip_in_id_order(spark):
    texts = odd_texts()[-300:]
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, "no id")]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, start string").repartition(5)
    path = tf.new_run_dir(spark, "test-tokens")
    tf.write_token_files(docs, PATH, path, end_id=2, shard_tokens=5000)
    assert spark.read.parquet(path).count() > 3
    got = sorted(map(tuple, tf.describe_token_files(spark, path).collect()), key=lambda r: r[1])
    tokenizer, start, expected = Tokenizer.from_file(PATH), 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected
    assert tf.tokenize_to_files(docs.limit(0), PATH, 2).collect() == []


def test_searches_equal_brute_force(spark):
    texts = odd_texts()[:400]
    rows = [*enumerate(texts), (7, "the"), (None, "the the"), (None, None)]
    path = tf.new_run_dir(spark, "test-token-search")
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), PATH, path, end_id=2, shard_tokens=1000)
    tokenizer = Tokenizer.from_file(PATH)
    ids = [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in rows]
    the = tokenizer.encode("the").ids[0]
    wanted = [the, 2, 49_999, 10**9]
    counts = {r.token: r.occurrences for r in tf.count_tokens(spark, path, [*wanted, the]).collect()}
    assert counts == {t: sum(own.count(t) for _, own in ids) for t in wanted}
    for token in wanted:
        places = sorted(((i, n) for i, own in ids for n, t in enumerate(own) if t == token), key=str)
        assert sorted(map(tuple, tf.find_token(spark, path, token).collect()), key=str) == places
    got = sorted((r.doc_id, r.ids) for r in tf.read_documents(spark, path, [7, 399, 5000]).collect())
    assert got == sorted((i, own) for i, own in ids if i in (7, 399))
    assert tf.read_documents(spark, path, []).collect() == []


def test_rows_without_id_fill_several_partitions(spark):
    docs = spark.range(400).selectExpr("if(id < 300, null, id) AS doc_id", "concat('text ', id) AS text")
    path = tf.new_run_dir(spark, "test-token-ranges")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # it would merge such small partitions
    try:
        tf.write_token_files(docs, PATH, path, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [r.n for r in spark.read.parquet(path).selectExpr("size(doc_ids) AS n").collect()]
    assert sum(sizes) == 400 and max(sizes) < 200
    assert sorted(r.start for r in tf.describe_token_files(spark, path).where("doc_id >= 300").collect())[0] > 300
