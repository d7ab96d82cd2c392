"""Repair of conversations against an exhaustive solver; all chat turns are made up for these tests."""

import hashlib
import itertools
import random

import pytest

from stratus.llm import conversations


def _next(role, initial):
    """Role after keeping a turn, or None if it can't stay there."""
    return {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}.get((role, initial))


def _exhaustive(turns):
    """Cheapest audits over all paths, from the end to the start."""
    best = {role: (0, "") if role in ("", "a") else (999, "") for role in ("", "s", "u", "a")}
    due = lambda role: "a" if role == "u" else "u"
    for turn in [*reversed(turns), None]:
        for _ in range(4):
            best = {role: min(old, (2 + best[due(role)][0], "I" + best[due(role)][1])) for role, old in best.items()}
        if turn is None:
            return best[""]
        options = {role: [(3 + best[role][0], "D" + best[role][1])] for role in best}
        for role in best if turn != "-" else ():
            more = int(turn.isupper())
            options[role].append((2 + more + best[due(role)][0], "R" + best[due(role)][1]))
            after = _next(role, turn.lower())
            if after:
                options[role].append((more + best[after][0], "K" + best[after][1]))
        best = {role: min(o) for role, o in options.items()}


def test_search_finds_the_least_audit():
    short = ["".join(t) for n in range(1, 5) for t in itertools.product("suaxUA-", repeat=n)]
    dice = random.Random(2)
    for turns in [*short, *("".join(dice.choices("suaxSUAX-", k=dice.randrange(5, 30))) for _ in range(300))]:
        assert conversations.cheapest(turns, 0, (0, 3), True) == _exhaustive(turns), turns


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello."),
        (2, 3, "assistant", "Second"), (2, 0, "system", "Rules."), (2, 5, "user", "Third?"),
        (3, 1, "user", "Same."), (3, 2, "user", "Same."), (3, 3, "assistant", None),
        (4, None, None, "Who?"), (None, 1, "user", "No id."), (None, 2, "assistant", "Fine."),
    ]
    dice = random.Random(9)
    rows += [(5, k, dice.choice(["user", "assistant", "system", "tool"]), dice.choice([f"Turn {k}.", f"turn {k}", "", "Same."])) for k in range(3 * conversations.STRETCH)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, stretch int").repartition(3)
    report, turns = conversations.repair(table)
    return rows, {r.conv_id: r for r in report.collect()}, turns, {r.conv_id: r.sha256 for r in conversations.checksums(turns).collect()}


def test_report(repaired):
    _, report, _, _ = repaired
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    got = {k: tuple(r[c] for c in columns) for k, r in report.items() if k != 5}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 0, 0, 1, 1, 5, "KDKI"),
        3: (0, 1, 1, 0, 1, 8, "KDDI"),
        4: (0, 0, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }


def test_turns_and_checksums(repaired):
    _, _, turns, sums = repaired
    second = turns.where("conv_id = 2").orderBy("stretch", "nth").collect()
    assert [(t.role, t.text, t.edit) for t in second] == [("system", "Rules.", "K"), ("user", "Third?", "K"), ("assistant", "", "I")]
    assert sums[2] == hashlib.sha256(b"system:Rules.\nuser:Third?\nassistant:").hexdigest()
    assert 4 not in sums


def test_long_conversation_in_stretches(repaired):
    rows, report, _, _ = repaired
    seen, turns = set(), ""
    for _, _, role, text in (r for r in rows if r[0] == 5):
        initial = role[0] if role[0] in "sua" else "x"
        turns += "-" if not text or (role, text) in seen else initial if text.endswith(".") else initial.upper()
        seen.add((role, text))
    assert (report[5].cost, report[5].audit) == _exhaustive(turns)


def test_empty_table(spark):
    report, turns = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == 0 and turns.count() == 0
