import random
import re

import pyarrow as pa

from tierhouse.llm.quality_rules import judge_quality, measure


def brute_force(text):
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    grams = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    hit = {k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(i, i + 8)}
    lines, dup = set(), 0
    for line in t.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(hit)


def odd_texts():
    rng = random.Random(8)
    parts = ["a ", "b ", "The ", "é\U0001f600 ", "\n", "\r\n", "\x85", "# ", "** ", " x\n", "x\n", "one two three four five six seven eight nine "]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)] + ["", None, " ", "\n\n", "a b " * 3000]


def test_counts_equal_brute_force():
    texts = odd_texts()
    m = measure(pa.array(texts))
    got = list(zip(*(m[k].tolist() for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))))
    assert got == [brute_force(t) for t in texts]


def test_noise_is_far_from_every_language(spark):
    rng = random.Random(2)
    words = "the of and to in that is was house water river stone garden walks slowly under bright old trees".split()
    prose = [" ".join(rng.choice(words) for _ in range(300)).capitalize() + "." for _ in range(60)]
    noise = [" ".join(rng.choice(words).upper() + "$$$" for _ in range(300)) for _ in range(3)]
    rows = [(t, i, "en") for i, t in enumerate(prose)] + [(t, 100 + i, rng.choice(["en", None, "xx"])) for i, t in enumerate(noise)]
    rows += [(None, 200, None), ("", 201, "en"), ("short text", 202, "en"), ("the same old eight words over and over " * 40, 203, "en"), (prose[0], None, None)]
    docs = spark.createDataFrame(rows, "text string, doc_id long, lang string")
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs).collect()}
    assert all(kept[i] == (False, True) for i in [*range(60), None])
    assert all(kept[i] == (False, False) for i in (100, 101, 102))
    assert all(kept[i] == (True, False) for i in (200, 201, 202, 203))
    assert judge_quality(docs.limit(0)).collect() == []


def test_few_texts_of_a_rare_language_are_kept(spark):
    """Made-up prose: three Greek texts among many English ones."""
    rng = random.Random(4)
    text = lambda words: " ".join(rng.choice(words) for _ in range(300))
    rows = [(i, text("the of and to in that is was house water river stone garden walks slowly".split()), "en") for i in range(40)]
    rows += [(100 + i, text("και το νερό σπίτι δέντρο ποτάμι παλιός κήπος".split()), "el") for i in range(3)]
    assert all(r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect())


def test_noise_is_no_reference_for_itself(spark):
    """Made-up noise, enough of it to be a reference, without a label or under one of its own."""
    rng = random.Random(3)
    words = "the of and to in that is was house water river stone garden walks slowly under bright old trees".split()
    text = lambda end: " ".join(rng.choice(words) + end for _ in range(300))
    rows = [(i, text(""), "en") for i in range(40)] + [(100 + i, text("$$$"), (None, "unknown", "xx")[i % 3]) for i in range(90)]
    rows += [(300 + i, " ".join(rng.choice(["και", "το", "νερό", "σπίτι", "δέντρο"]) for _ in range(300)), None if i % 2 else "el") for i in range(40)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(k == (not 100 <= i < 300) for i, k in kept.items())
