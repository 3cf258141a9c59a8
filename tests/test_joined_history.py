import datetime as dt
import random
from itertools import combinations

from tierhouse.operators import candidate_keys as search
from tierhouse.operators.candidate_keys import candidate_keys
from tierhouse.operators.history import join_histories


def test_joined_histories_equal_brute_force(spark):
    rng = random.Random(4)
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * d)
    side = lambda hot: {(k, day(d)): rng.choice([None, "v", f"v{d}"]) for k, n in ((1, hot), (None, 3), *((k, 4) for k in range(2, 40)))
                        for d in rng.sample(range(400), rng.randrange(n + 1) if k != 1 else n)}
    left, right = side(300), side(40)
    frame = lambda rows, name: spark.createDataFrame([(*k, v, i) for i, (k, v) in enumerate(rows.items())], f"k int, since timestamp_ntz, {name} string, {name}_id int")
    place = {id(s): {k: i for i, k in enumerate(s)} for s in (left, right)}
    want = []
    for key in {k for k, _ in [*left, *right]}:
        starts = sorted({t for k, t in [*left, *right] if k == key})
        for at, upto in zip(starts, [*starts[1:], None]):
            row = [key, at, upto]
            for s in (left, right):
                last = max((t for k, t in s if k == key and t <= at), default=None)
                row += [None, None] if last is None else [s[key, last], place[id(s)][key, last]]
            want.append(tuple(row))
    for partitions in (1, 9):  # with nine, key 1 fills several partitions
        got = join_histories(frame(left, "a"), frame(right, "b"), "k", "since", "until", partitions).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def brute_force_keys(rows, names):
    rows, found = set(rows), []
    for size in range(1, len(names) + 1):
        for some in combinations(range(len(names)), size):
            if not any(set(k) <= set(some) for k in found) and len({tuple(r[i] for i in some) for r in rows}) == len(rows):
                found.append(some)
    return sorted(tuple(names[i] for i in k) for k in found)


def test_candidate_keys_equal_brute_force(spark):
    rng = random.Random(5)
    names = ["id", "b", "c.d", "e", "f"]
    for widths in ((3, 3, 3, 3, 3), (40, 9, 2, 30, 2), (90, 90, 1, 5, 5)):
        rows = [tuple(None if (v := rng.randrange(w)) == 0 else str(v) for w in widths) for _ in range(60)]
        df = spark.createDataFrame(rows + rows[:20], "id string, b string, `c.d` string, e string, f string")
        assert sorted(candidate_keys(df)) == brute_force_keys(rows, names)
        assert sorted(candidate_keys(df, rows_at_once=0)) == brute_force_keys(rows, names)  # by shares, as in large tables
    assert candidate_keys(df.limit(0)) == candidate_keys(df.limit(1)) == [(n,) for n in names]


def test_large_tables_are_read_few_times_for_their_keys(spark, monkeypatch):
    rng = random.Random(6)
    names = ["order", "line", "c", "d", "e"]
    rows = [(i // 4, i % 4 or None, *(rng.choice([None, *range(w)]) for w in (30, 9, 3))) for i in range(2000)]
    df = spark.createDataFrame(rows + rows[:50], "order int, line int, c int, d int, e int")
    searched, colliding = [], search._colliding
    monkeypatch.setattr(search, "_colliding", lambda some, *rest: searched.append(some.count()) or colliding(some, *rest))
    assert sorted(candidate_keys(df, rows_at_once=200)) == brute_force_keys(rows, names)
    assert searched[0] < 400 and searched.count(2000) <= 4
