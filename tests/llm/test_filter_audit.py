import random
import re
from collections import Counter
from itertools import permutations

from tierhouse.llm.filter_audit import failed_filters, fold_orders


def brute_force(rows, labels):
    """Run the filters over all documents in each of the 120 orders."""
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        own = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)}
        fails.append((source or "", {k for k, v in own.items() if v}, labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                removed = [f for f in left if letter in f[1]]
                redundant = sum(letter in f[1] for f in gone)
                left = [f for f in left if letter not in f[1]]
                gone += removed
                alone = sum(f[0] == part and f[1] == {letter} for f in fails)
                out[part, order, step] = [len(left), len(removed), redundant, alone, sum(f[2][0] == 1 for f in removed), sum(f[2][1] == 1 for f in removed)]
                shapley[part, letter] += len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_running_every_order(spark):
    rng = random.Random(5)
    rows = []
    for i in range(120):
        words = [rng.choice(["wörd", "Big", "LOUD", "x#", " ", "plain", f"w{rng.randrange(90)}"]) for _ in range(rng.choice([0, 3, 49, 50, 80]))]
        rows.append((i, rng.choice([" ", "\n", "\x0b "]).join(words), rng.choice(["a", "a", "b", "", None])))
    rows += [(200 + i, rows[i][1], "b") for i in range(0, 60, 2)]  # copies
    rows += [(7, rows[7][1], "a"), (None, "no id", "a"), (None, "no id", "a"), (500, None, None), (501, "", "b")]
    labels = {i: (rng.choice([0, 1]), rng.choice([0, 1])) for i in range(0, 210, 3)}
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "doc_id long, text string, source string, failed int, digest int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = fold_orders(failed_filters(docs, marks)).collect()
    want = brute_force(rows, labels)
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert fold_orders(failed_filters(docs, marks)).collect() == []
