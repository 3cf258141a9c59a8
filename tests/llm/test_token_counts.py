import os
import random

import sentencepiece

from tierhouse.llm.token_counts import Counter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts(count, longest):
    """Made-up texts of rare characters, runs of spaces and words without any."""
    rng = random.Random(1)
    parts = [" ", "  ", "     ", "\n", "▁", " ", "the", " The", "é", "日本", "\U0001f600", "</s>", " <s> ", "x", "123", " ab", "\x00", "."]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(longest))) for _ in range(count)]


def test_spliced_counts_equal_whole_encoding():
    texts = odd_texts(800, 400) + ["", " ", "a" * 3000, "a " * 900, " " * 700, "x" * 600 + " "]
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    for chunk, overlap in ((64, 8), (200, 16)):
        assert Counter(PATH, chunk, overlap).count(texts) == [len(x) for x in model.encode(texts)]


def test_counts_per_row(spark):
    texts = odd_texts(50, 100) + [None, "", "word " * 30_000]
    docs = spark.createDataFrame([(t, i, 0) for i, t in enumerate(texts)] + [("again", 3, 0), ("x", None, 0)], "text string, doc_id long, n_tokens int")
    model = sentencepiece.SentencePieceProcessor(model_file=PATH)
    expected = []
    for i, t in [*enumerate(texts), (3, "again"), (None, "x")]:
        n = len(model.encode(t or ""))
        expected.append((i, len((t or "").encode()), n, n > 4096))
    assert sorted(map(tuple, count_tokens(docs, PATH).collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(docs.limit(0), PATH).collect() == []
