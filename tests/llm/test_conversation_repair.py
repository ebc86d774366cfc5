"""Conversation repair against a search through all edits.  All turns are made up for these tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tiffin.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string"


def searched(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Try every row of edits with up to three insertions and every choice of roles."""
    best = (10**9, "")
    for inserted in range(4):
        for edits in itertools.product("KRDI", repeat=len(turns) + inserted):
            if edits.count("I") != inserted:
                continue
            left, cost, choices = iter(turns), 0, []
            for edit in edits:
                role, fault = ("", " ") if edit == "I" else next(left)
                if edit == "D":
                    cost += 3
                    continue
                if fault in "bd":
                    break
                cost += (0 if edit == "K" else 2) + (fault == "t")
                choices.append(role if edit == "K" else "ua")
            else:
                sound = any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in itertools.product(*choices))
                if sound:
                    best = min(best, (cost, "".join(edits)))
    return best


def test_cheapest_edits_of_short_conversations():
    kinds = ["s ", "u ", "a ", "x ", "ut", "at", "ub", "ad"]
    short = [turns for n in range(3) for turns in itertools.product(kinds, repeat=n)]
    longer = random.Random(2).sample([*itertools.product(kinds, repeat=3)], 80)
    for turns in short + longer:
        given = tuple((t[0], t[1]) for t in turns)
        assert cheapest_edits(given) == searched(given), turns


def test_edits_of_long_conversations():
    rng = random.Random(4)
    for n in (7, 30, 401):
        turns = [(rng.choice("suax"), rng.choice("  tbd")) for _ in range(n)]
        cost, edits = cheapest_edits(turns)
        assert len(edits.replace("I", "")) == n
        # The last turns can't be repaired for less than the whole costs beyond its beginning.
        assert cheapest_edits(turns[:-1])[0] <= cost + 4


def row(found):
    return (found.gaps, found.blank, found.duplicate, found.truncated, found.illegal, found.cost, found.audit)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"), (1, 3, "assistant", "Because"),
        (2, 0, "assistant", "Hello."), (2, None, "user", "Hi!"),
        (3, 0, None, None),
        (4, 5, "user", " \t"), (4, 9, None, "What?"), (4, 9, "assistant", None),
        (None, 0, "user", "Null is a name too."), (None, 1, "user", "Null is a name too."),
    ]
    result = repair_conversations(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    found = {r.conv_id: r for r in result.collect()}
    assert row(found[1]) == (1, 0, 1, 1, 1, 4, "KKKD")
    assert [tuple(t) for t in found[1].repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because")]
    assert row(found[2]) == (0, 0, 0, 0, 0, 0, "KK")
    assert row(found[3]) == (0, 0, 0, 0, 0, 0, "") and found[3].repaired == []
    assert row(found[4]) == (3, 2, 0, 0, 2, 9, "DDD") and found[4].repaired == []
    assert row(found[None]) == (0, 0, 1, 0, 1, 5, "KDI")
    assert [tuple(t) for t in found[None].repaired] == [("user", "Null is a name too."), ("assistant", "")]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [5000])
def test_long_conversation(spark, n):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.", "") for i in range(n)]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.cost, found.audit, len(found.repaired)) == (0, "K" * n, n)
