"""Conversation repair against trying every sequence of edits.  All turns are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from payframe.llm.conversations import repair_conversations

SPACE = " \t\n\v\f\r"


def _faults(turns):
    seen, faults = set(), []
    for role, text in turns:
        if not text.strip(SPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("-" if text.rstrip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def _repairs(turns, faults, most_inserted=2):
    """Every (cost, audit, repaired turns), with roles tried in all ways."""
    found = [(0, "", ())]
    for (role, text), fault in [*zip(turns, faults), (("", ""), "end")]:
        for _ in range(most_inserted):
            found += [
                (cost + 5, audit + "I", (*kept, (new, "")))
                for cost, audit, kept in found
                if audit.count("I") < most_inserted
                for new in ("user", "assistant")
            ]
        found = list(dict.fromkeys(found))
        if fault == "end":
            break
        grown = [(cost + 2, audit + "D", kept) for cost, audit, kept in found]
        if fault not in ("blank", "duplicate"):
            more = 5 * (fault == "truncated")
            grown += [(cost + more, audit + "K", (*kept, (role, text))) for cost, audit, kept in found]
            for new in ("user", "assistant"):
                grown += [(cost + more + 1, audit + "R", (*kept, (new, text))) for cost, audit, kept in found]
        found = grown
    return [r for r in found if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in r[2]))]


def _expected(turns):
    faults = _faults(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    counts = Counter(faults)
    return (counts["blank"], counts["duplicate"], counts["truncated"], illegal, *min(_repairs(turns, faults)))


@pytest.mark.parametrize("segment_turns", [1000, 2])
def test_repairs_equal_trying_all_edits(spark, segment_turns):
    draw = random.Random(3)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", ""], ["Yes.", "No?", "and then", " ", "", "Go!\n"]
    conversations = {i: [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 5))] for i in range(120)}
    conversations[500] = [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello."), ("user", "Bye.")]
    rows = [(i, 2 * t, role or None, text or None, 1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, cost int")
    summary, repaired = repair_conversations(table, segment_turns)
    turns: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        turns.setdefault(r.conv_id, []).append(r)
    found = {r.conv_id: r for r in summary.collect()}
    assert found.keys() == conversations.keys()
    for i, given in conversations.items():
        r, stay = found[i], turns.get(i, [])
        kept = tuple((t.role, t.text) for t in stay)
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, kept) == _expected(given), given
        assert r.gaps == len(given) - 1
        assert [t.position for t in stay] == list(range(1, len(stay) + 1))
        assert "".join(t.edit for t in stay) == r.audit.replace("D", "")


def test_odd_turns_and_a_long_conversation(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    long = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(5001)]
    odd = [(None, None, "user", "Hi."), (None, 7, "assistant", "Hello."), (None, 9, None, None), (2, None, None, None)]
    summary, repaired = repair_conversations(spark.createDataFrame(long + odd, schema))
    assert {r.conv_id: tuple(r)[1:] for r in summary.collect()} == {
        1: (0, 0, 0, 0, 0, 2, "K" * 5000 + "D"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (1, 1, 0, 0, 1, 2, "KKD"),
    }
    assert repaired.where("conv_id = 1").count() == 5000
    empty = repair_conversations(spark.createDataFrame([], schema))
    assert [df.count() for df in empty] == [0, 0]
