"""The conversations in these tests are made up, damaged ones included."""

import random
import re
from itertools import product

from starledger.llm.turn_repair import LONG, Turn, _by_length, _by_phase, apply_edits, cheapest_repair, repair_conversations


def every_repair(turns, most):
    """(cost, audit) of each way to edit ``turns`` into a sound order with up to ``most`` insertions; the least of them."""
    found = []

    def go(i, initials, cost, audit, inserts):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            found.append((cost, audit))
        if inserts < most:
            for speaker in "ua":
                go(i, initials + speaker, cost + 3, audit + "I", inserts + 1)
        if i < len(turns):
            turn = turns[i]
            go(i + 1, initials, cost + 4, audit + "D", inserts)
            if not turn.must_go:
                go(i + 1, initials + turn.initial, cost + turn.fault, audit + "K", inserts)
                for speaker in "ua":
                    go(i + 1, initials + speaker, cost + turn.fault + 3, audit + "R", inserts)

    go(0, "", 0, "", 0)
    return min(found)


def test_cheapest_repair_is_the_best_of_all_repairs():
    kinds = [Turn(i, g, f) for i, (g, f) in product("suat", ((False, 0), (False, 3), (True, 0)))]
    cases = [list(c) for n in range(3) for c in product(kinds, repeat=n)]
    rng = random.Random(31)
    cases += [rng.choices(kinds, k=rng.randint(3, 5)) for _ in range(60)]
    for turns in cases:
        expected = every_repair(turns, 3)
        assert _by_length(turns) == _by_phase(turns) == expected


def test_long_conversations_have_the_same_repair_either_way():
    rng = random.Random(32)
    for n in (40, 150, 400):
        turns = [Turn("ua"[k % 2] if rng.random() < 0.9 else rng.choice("suat"), rng.random() < 0.1, 3 * (rng.random() < 0.1)) for k in range(n)]
        assert _by_length(turns) == _by_phase(turns)
    cost, audit = cheapest_repair([Turn("ua"[k % 2], False, 0) for k in range(LONG * 5)])
    assert (cost, audit) == (0, "K" * (LONG * 5))


def test_edits_apply_in_order():
    assert apply_edits([("system", "a."), ("user", "b."), ("user", "c.")], "KKR") == [("system", "a."), ("user", "b."), ("assistant", "c.")]
    assert apply_edits([("assistant", "b.")], "IK") == [("user", ""), ("assistant", "b.")]


ROWS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
    (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 4, "assistant", "Because"),
    (3, 0, "user", "Go on."), (3, 0, "user", "Go on."), (3, 1, "assistant", " \n"),
    (4, None, None, None), (4, 5, "tool", "x" * 2_000_000 + "!"),
    (None, 1, "assistant", "Lost."),
]


def test_figures_and_repaired_turns(spark):
    df = spark.createDataFrame([(*row, 0, "x") for row in ROWS], "conv_id long, turn long, role string, text string, cost int, audit string")
    got = {r["conv_id"]: r for r in repair_conversations(df.repartition(5)).collect()}
    figures = {k: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"], r["audit"]) for k, r in got.items()}
    assert figures == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 0, 1, 0, 3, "KKK"),
        3: (0, 1, 1, 0, 1, 11, "KDDI"),
        4: (0, 1, 0, 0, 1, 8, "DD"),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    assert [tuple(t) for t in got[None]["repaired"]] == [("user", ""), ("assistant", "Lost.")]
    assert repair_conversations(df.limit(0)).count() == 0
