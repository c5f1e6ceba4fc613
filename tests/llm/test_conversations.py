"""Conversation repair against an exhaustive search, on turns made up for these tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import cache

import pytest

from logloom.llm.conversations import Repair, fault_of, repair_report, repaired_turns

SAID = ["Hello.", "Why?", "so then", "", " \t", "Yes! ", "a.b", None]
ROLES = ["user", "assistant", "system", "tool", None]


def cheapest(turns):
    """The least ``(cost, audit, lines)`` over all edits; ``turns`` are ``role, text, fault``."""
    after = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted=0):
        found = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def then(cost, edit, line, *state):
            for total, audit, lines in [rest(*state)] if rest(*state) else []:
                found.append((cost + total, edit + audit, (line, *lines) if line else lines))

        given = {"u": "user", "a": "assistant"}
        for new in after[last]:
            if new != "s" and inserted < 2:  # more in a row only add to the cost
                then(2, "I", f"{given[new]}:", i, new, inserted + 1)
            if i < len(turns) and turns[i][2] not in ("blank", "duplicate"):
                role, text, fault = turns[i]
                if role[:1] == new:
                    then(fault == "truncated", "K", f"{role}:{text}", i + 1, new)
                if new != "s":
                    then(2 + (fault == "truncated"), "R", f"{given[new]}:{text}", i + 1, new)
        if i < len(turns):
            then(3, "D", None, i + 1, last)
        return min(found, default=None)

    return rest(0, "")


def made_up(count, longest, seed):
    pick = random.Random(seed)
    return [(c, pick.choice([None, *range(longest)]), pick.choice(ROLES[:pick.choice([2, 5])]), pick.choice(SAID))
            for c in range(count) for _ in range(pick.randint(1, longest))]


def expected_reports(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is not None, turn or 0, " " if role is None else role,
                                 " " if text is None else text))
    for conv_id, turns in grouped.items():
        turns.sort()
        said = [t[2:] for t in turns]
        checked = [(*t, fault_of(t[1], t in said[:i])) for i, t in enumerate(said)]
        cost, audit, lines = cheapest(tuple(checked))
        known = {t[1] for t in turns if t[0]}
        initials = [t[0][:1] for t in said]
        yield (conv_id, max(known) - min(known) + 1 - len(known) if known else 0,
               *[sum(c[2] == fault for c in checked) for fault in ("blank", "duplicate", "truncated")],
               sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
               hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def rows():
    return made_up(300, 9, 1) + [(None, 0, "user", "No id."), (None, 1, "assistant", "None.")]


def test_reports_equal_an_exhaustive_search(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = repair_report(table.selectExpr("*", "1 AS repeated", "2 AS cost")).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected_reports(rows)))
    assert repair_report(table.limit(0)).collect() == []


def test_repaired_turns_are_in_order_and_add_up_to_the_report(spark, rows):
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = defaultdict(list)
    for r in repaired_turns(table).orderBy("conv_id", "place").collect():
        found[r.conv_id].append(r)
    for report in repair_report(table).collect():
        turns = found[report.conv_id]
        assert [t.place for t in turns] == list(range(len(turns)))
        assert "".join(t.edit for t in turns) == report.audit
        left = [t for t in turns if t.role is not None]
        assert re.fullmatch("(s?(ua)+)?", "".join(t.role[0] for t in left))
        text = "\n".join(f"{t.role}:{t.text}" for t in left)
        assert hashlib.sha256(text.encode()).hexdigest() == report.repaired_sha256


def open_steps(repair):
    steps = set()
    for _, step in repair.best.values():
        while step is not repair.root and id(step) not in steps:
            steps.add(id(step))
            step = step.parent
    return len(steps)


@pytest.mark.parametrize("roles, faults, settles", [
    (["user", "assistant"], [None], True), (["user", "assistant"], ["blank"], True),
    (["user", "assistant", "system"], [None, "truncated", "blank", "duplicate"], True),
    (["user"], [None, "truncated"], False), (["tool", "system"], [None], False)])
def test_long_conversations_settle_as_they_pass(roles, faults, settles):
    pick = random.Random(2)
    turns = [(pick.choice(roles), str(i), pick.choice(faults)) for i in range(5_000)]
    repair, edits = Repair(), []
    for turn in turns:
        edits += repair.add(*turn)
        assert not settles or open_steps(repair) < 300
    edits += repair.finish()
    assert len([e for e, _ in edits if e != "I"]) == len(turns)
    short = Repair()
    audit = [e for t in turns[:150] for e, _ in short.add(*t)] + [e for e, _ in short.finish()]
    assert (short.cost, "".join(audit)) == cheapest(tuple(turns[:150]))[:2]
