"""Repairs against a search through all edits, and the faults of small conversations."""

from __future__ import annotations

import heapq
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from gridledger.llm import conversations


def _cheapest(turns):
    """(cost, audit) by trying every edit, cheapest first, for turns of (initial, fault)."""
    todo, met = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(todo)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = at, roles[:1] + roles[-1:] * (len(roles) > 1)
        if state in met or not re.fullmatch("s?(ua)*u?", roles):
            continue
        met.add(state)
        for role in "ua":
            heapq.heappush(todo, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(todo, (cost + 4, audit + "D", at + 1, roles))
            if fault in (0, 3):
                heapq.heappush(todo, (cost + fault, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(todo, (cost + fault + 3, audit + "R", at + 1, roles + new))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suua-"), st.sampled_from([0, 0, 0, 1, 2, 3])), max_size=9))
def test_repairs_are_the_cheapest(turns):
    cost, audit, result = conversations.repair("".join(conversations._symbol(*t) for t in turns))
    assert (cost, audit) == _cheapest(turns)
    roles = "".join(turns[t["place"]][0] if t["role"] is None else t["role"][0] for t in result)
    assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_runs_take_powers(monkeypatch):
    symbols = "".join(conversations._symbol(r, 0) for r in "s" + "u" * 5000 + "a" * 3001)
    whole = conversations.repair(symbols)
    monkeypatch.setattr(conversations, "_UNROLLED", 7)
    assert conversations.repair(symbols) == whole and len(whole[1]) >= 8002


def test_faults_and_repaired_turns(spark, monkeypatch):
    monkeypatch.setattr(conversations, "_BLOCK_BITS", 1)
    # made-up turns: a gap, a repeated question, a blank and a cut answer, a tool's output, nulls
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 4, "assistant", "Because"),
            (2, None, "user", "Hi!"), (2, 3, "assistant", " \t"), (3, 0, "tool", "42."), (4, None, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    turns = spark.createDataFrame([(*r, 9) for r in rows], "conv_id long, turn int, role string, text string, place int")
    reports, repaired = conversations.repair_conversations(turns)
    assert sorted(map(tuple, reports.collect()), key=str) == sorted([
        (1, 2, 0, 1, 1, 1, 7, "KKDK"), (2, 0, 1, 0, 0, 0, 7, "KDI"), (3, 0, 0, 0, 0, 0, 4, "D"), (4, 0, 1, 0, 0, 0, 4, "D"),
        (None, 0, 0, 0, 0, 0, 0, "KK")], key=str)
    assert Counter(map(tuple, repaired.drop("step").collect())) == Counter([
        (1, "Keep", "system", "Be kind."), (1, "Keep", "user", "Why?"), (1, "Keep", "assistant", "Because"),
        (2, "Keep", "user", "Hi!"), (2, "Insert", "assistant", ""), (None, "Keep", "user", "Who?"), (None, "Keep", "assistant", "Me.")])
    assert [part.count() for part in conversations.repair_conversations(turns.limit(0))] == [0, 0]
