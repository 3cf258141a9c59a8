import random

from tierhouse.operators.similar import one_edit_apart


def edits(text, letters):
    yield from (text[:i] + text[i + 1:] for i in range(len(text)))
    for i in range(len(text) + 1):
        yield from (text[:i] + c + text[i:] for c in letters)
    yield from (text[:i] + c + text[i + 1:] for i in range(len(text)) for c in letters if c != text[i])


def test_equals_trying_every_edit(spark):
    rng = random.Random(3)
    texts = lambda: ["", None, *("".join(rng.choices("abé\U0001f600", k=rng.randrange(1, 6))) for _ in range(120))]
    left, right = texts(), texts()
    got = one_edit_apart(spark.createDataFrame([(t,) for t in left], "a string"), "a", spark.createDataFrame([(t,) for t in right], "b string"), "b")
    there = set(right) - {None}
    want = {(a, b) for a in set(left) - {None} for b in edits(a, "abé\U0001f600") if b in there}
    assert sorted(map(tuple, got.collect())) == sorted(want)
