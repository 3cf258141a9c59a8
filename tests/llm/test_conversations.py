import random
import re
from itertools import product

from tierhouse.llm import conversations
from tierhouse.llm.conversations import Edit, cheapest_edits, repair_conversations, sorts_before


def brute_force(shape):
    """All edit records with up to two inserts, cheapest first, then in ASCII order."""
    found = set()

    def go(i, roles, audit, cost, inserts):
        if i == len(shape) and re.fullmatch("(s?(ua)+)?", roles):
            found.add((cost, audit))
        if inserts:
            for role in "ua":
                go(i, roles + role, audit + "I", cost + 5, inserts - 1)
        if i == len(shape):
            return
        go(i + 1, roles, audit + "D", cost + 2, inserts)
        if shape[i] != "x":
            cost += 5 * shape[i].isupper()
            go(i + 1, roles + shape[i].lower(), audit + "K", cost, inserts)
            for role in "ua":
                go(i + 1, roles + role, audit + "R", cost + 1, inserts)

    go(0, "", "", 0, 2)
    return min(found)


def test_cheapest_edits_equal_brute_force(monkeypatch):
    shapes = ["".join(p) for n in range(4) for p in product("suaoSUAx", repeat=n)]
    rng = random.Random(1)
    shapes += ["".join(rng.choices("suaoUAx", (1, 6, 6, 1, 1, 1, 1), k=rng.choice([5, 6]))) for _ in range(60)]
    want = {s: brute_force(s) for s in shapes}
    assert {s: cheapest_edits(s) for s in shapes} == want
    monkeypatch.setattr(conversations, "MODULUS", 3)  # most hashes collide
    assert {s: cheapest_edits(s) for s in shapes} == want


def test_records_compare_like_their_letters():
    rng = random.Random(2)
    nodes = [Edit("", None)]
    for _ in range(400):
        nodes.append(Edit(rng.choice("DK"), rng.choice(nodes[-12:])))
    for a, b in (rng.sample(nodes, 2) for _ in range(4000)):
        assert sorts_before(a, b) == (a.letters() < b.letters())


def test_long_transcript():
    cost, audit = cheapest_edits("s" + "ua" * 20_000 + "u" + "ua" * 20_000)
    assert cost == 2 and audit.count("K") == 80_001 and audit.count("D") == 1


# Made-up chat turns.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 4, "assistant", "Hello. \n"),
    (2, 5, "user", "Why?"), (2, 6, "assistant", "Because"), (2, 6, "assistant", " \t"),
    (3, None, None, "lost."), (3, 1, "user", None), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    (4, 0, "assistant", "One."), (4, 1, "user", "Two."),
]


def test_repaired_transcripts(spark):
    turns = spark.createDataFrame([(*t, 1, "x") for t in TURNS], "conv_id long, turn long, role string, text string, cost int, present string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id int")
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(turns, ids).collect()}
    assert got == {
        1: (1, 0, 1, 0, 1, 2, "KKDK", [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. \n")]),
        2: (0, 1, 0, 1, 1, 6, "DDD", []),
        3: (0, 1, 0, 0, 1, 4, "DD", []),
        None: (0, 0, 0, 0, 0, 0, "KK", [("user", "A."), ("assistant", "B.")]),
        4: (0, 0, 0, 0, 0, 2, "RR", [("user", "One."), ("assistant", "Two.")]),
        9: (0, 0, 0, 0, 0, 0, "", []),
    }


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(turns).collect() == []
