"""Statements here are made up: true values with planted errors."""

import random

from tierhouse.operators.trust import learn_trust

SOURCES = ["shop", "billing", "support", "survey"]


def planted(rates, values, count, seed):
    rng = random.Random(seed)
    truth = [rng.choice(values) for _ in range(count)]
    return truth, [(i, s, rng.choice(truth) if rng.random() < rate else t) for i, t in enumerate(truth) for s, rate in zip(SOURCES, rates)]


def test_learned_trust_beats_votes_and_fixed_order(spark):
    rates = {"country": (0.7, 0.6, 0.5, 0.1), "year": (0.1, 0.5, 0.6, 0.7)}
    values = {"country": ["DE", "FR", "US", "US", "US", "CA"], "year": [str(y) for y in range(1950, 2000)]}
    truth, rows = {}, []
    for seed, field in enumerate(rates):
        right, stated = planted(rates[field], values[field], 1500, seed)
        truth[field] = right
        rows += [(i, field, s, v) for i, s, v in stated]
    found = learn_trust(spark.createDataFrame(rows + rows[:50], "id int, field string, source string, value string"), ["id"], SOURCES)
    wrong = {f: [0, 0, 0] for f in rates}
    for r in found.values.collect():
        for n, v in enumerate((r.first_stated, r.most_stated, r.learned_value)):
            wrong[r.field][n] += v != truth[r.field][r.id]
    for first, most, learned in wrong.values():
        assert learned <= first and learned <= 0.7 * most, wrong
    for r in found.trust.collect():
        assert abs(r.trust - (1 - rates[r.field][SOURCES.index(r.source)])) < 0.08, r


def test_odd_statements(spark):
    schema = "id int, field string, source string, value string"
    rows = [(1, "f", "shop", None), (1, "f", "billing", "a"), (1, None, "shop", "x"), (2, "f", "other", "b"), (None, "f", "survey", ""), (None, "f", "survey", "")]
    found = learn_trust(spark.createDataFrame(rows, schema), ["id"], SOURCES)
    assert sorted(map(tuple, found.values.collect()), key=str) == [(1, "f", "a", "a", "a"), (None, "f", "", "", "")]
    assert {(r.field, r.source) for r in found.trust.collect()} == {("f", "billing"), ("f", "survey")}
    empty = learn_trust(spark.createDataFrame([], schema), ["id"], SOURCES)
    assert empty.values.collect() == empty.trust.collect() == []
