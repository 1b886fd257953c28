"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import conversation_repair
from tidemark.llm.conversation_repair import cheapest_edits, repair_conversations, repair_reports

SOUND = re.compile("(s?(ua)+)?")


def search(turns):
    """Cheapest edits of ``(role, fault)`` turns, trying all in order of cost
    and then of the alphabet."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, edits
        if len(roles) < len(turns) + 4:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if fault in (0, 3):
                heapq.heappush(queue, (cost + fault, edits + "K", at + 1, roles + role))
                for other in "ua":
                    heapq.heappush(queue, (cost + fault + 3, edits + "R", at + 1, roles + other))


def as_codes(turns):
    return bytes("suax".index(role) * 4 + fault for role, fault in turns)


TURN = st.tuples(st.sampled_from("suax"), st.sampled_from([0, 0, 0, 1, 2, 3]))


@settings(max_examples=150, deadline=None)
@given(st.lists(TURN, max_size=5))
def test_edits_are_cheapest_and_first(turns):
    assert cheapest_edits(as_codes(turns)) == search(turns)


@pytest.mark.parametrize("step", [1, 7, 10_000])
@settings(max_examples=40, deadline=None)
@given(turns=st.lists(TURN, max_size=120))
def test_kept_costs_do_not_change_the_edits(step, turns):
    want = cheapest_edits(as_codes(turns))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(conversation_repair.math, "isqrt", lambda n: step)
        assert cheapest_edits(as_codes(turns)) == want


# Conversations made up for the test, some of them damaged on purpose.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 5, "user", "One?"), (2, 6, "assistant", "Two"), (2, 6, "tool", " \t"),
    (3, 4, "assistant", None), (3, None, None, "What."),
    (None, 1, "user", "Alone."), (None, 2, "assistant", "Yes? "),
]
SCHEMA = "conv_id long, turn long, role string, text string, place int, audit int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_reports(spark):
    turns = spark.createDataFrame([(*t, 0, 0) for t in TURNS], SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi!\nassistant:Hello.")),
        2: (4, 1, 1, 1, 2, 11, "KDKD", digest("user:One?\nassistant:Two")),
        3: (0, 1, 0, 0, 1, 8, "DD", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:Alone.\nassistant:Yes? ")),
        9: (0, 0, 0, 0, 0, 0, "", digest("")),
    }


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(5, 0, "assistant", "A.", 0, 0), (5, 1, "assistant", "B.", 0, 0), (6, 0, "user", "", 0, 0)], SCHEMA)
    assert sorted(map(tuple, repair_conversations(turns).collect())) == [(5, 0, "user", "A."), (5, 1, "assistant", "B.")]
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repair_reports(turns.limit(0), turns).count() == 2


def test_long_conversation_and_texts(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"{i} " + "x" * (i % 50 == 0) * 200_000 + ".", 0, 0) for i in range(3000)]
    report = repair_reports(spark.createDataFrame(rows, SCHEMA), spark.range(1, 2).withColumnRenamed("id", "conv_id")).first()
    assert report.audit == "K" * 3000 and report.repaired_sha256 == digest("\n".join(f"{r[2]}:{r[3]}" for r in rows))
