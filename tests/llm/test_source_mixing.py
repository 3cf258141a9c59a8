import random
import re
from collections import defaultdict

import pytest

from tierhouse.llm.source_mixing import mix_sources, mixed


def brute_force_targets(sizes, weights=(1, 2, 3), most=3):
    """Share by weight, stop sources at their caps, share what is left over again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while rest > 1e-9 and free:
        unit, rest = rest / sum(weight[s] for s in free), 0.0
        for s in list(free):
            target[s] += unit * weight[s]
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                free.discard(s)
    return target


def rows_of(rng):
    """Made-up documents: one source with most rows, tiny and empty sources, a null one."""
    out = []
    for source, n in [("a", 900), ("b", 120), ("Z", 8), ("é", 60), ("\U0001f600", 40), ("", 30), (None, 50), ("empty", 3)]:
        for _ in range(n):
            size = 0 if source == "empty" else rng.choice([0, 1, 5, 30, 30, 30, 200])
            out.append((" ".join(["wörd"] * size) + rng.choice(["", " ", "\n"]), len(out), source))
    return [*out, (None, None, "a"), ("x y", 5, "b"), ("x y", 5, "b")]


def test_targets_and_copies(spark, monkeypatch):
    monkeypatch.setattr("tierhouse.llm.source_mixing.CELL_ROWS", 50)
    rows = rows_of(random.Random(3))
    docs = spark.createDataFrame([(*r, 1, 1, 1) for r in rows], "text string, doc_id long, source string, size int, target int, _cell int")
    got = mix_sources(docs).collect()
    assert sorted(map(str, (r[:3] for r in got))) == sorted(map(str, rows))
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r.mix.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.mix.copies <= 3
        sizes[r.source] += r.mix.size
        taken[r.source] += r.mix.size * r.mix.copies
        largest[r.source] = max(largest[r.source], r.mix.size)
    target = brute_force_targets(sizes)
    for r in got:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(target[r.source])
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(3 * largest[s], 0.02 * target[s]), s
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(docs).collect() == []


def test_rows_without_ids_are_taken_alike_in_every_run(spark):
    rows = [(None, f"w{i} x y", "a" if i % 3 else "b", i) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    got = [sorted(map(tuple, mixed(d).collect()), key=str) for d in (docs, docs.repartition(7), docs.repartition(3, "text"))]
    assert got[0] == got[1] == got[2] and set(got[0]) < set(rows)
