"""Repaired conversations compared with a search that tries the edits in order of cost."""

import hashlib
import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from strata.llm import turnrepair as t

FOLLOWS = {t.START: (t.SYSTEM, t.USER), t.SYSTEM: (t.USER,), t.USER: (t.ASSISTANT,), t.ASSISTANT: (t.USER,)}


def _searched(turns):
    """Cheapest edits by trying all of them, cheaper and alphabetically earlier ones first."""
    heap, seen = [(0, "", 0, t.START)], set()
    while heap:
        cost, edits, i, state = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(turns) and state in (t.START, t.ASSISTANT):
            return cost, edits
        for role in FOLLOWS[state]:
            if role != t.SYSTEM:
                heapq.heappush(heap, (cost + 3, edits + "I", i, role))
            if i < len(turns) and turns[i] < t.BLANK:
                cut = 3 if turns[i] & t.CUT_OFF else 0
                if turns[i] & 3 == role:
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role))
                if role != t.SYSTEM:
                    heapq.heappush(heap, (cost + cut + 3, edits + "R", i + 1, role))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, state))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 3).flatmap(lambda role: st.sampled_from([role, role, role + t.CUT_OFF, role + t.BLANK, role + t.REPEATED])),
                max_size=40))
def test_edits_equal_those_of_a_search(turns):
    assert t.cheapest_edits(bytes(turns)) == _searched(turns)


# Made-up turns with faults of all kinds.
ROWS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi"), (1, 5, "user", " \t"),
        (2, None, None, None), (None, 0, "user", "One."), (None, 1, "user", "Two."), (3, 0, "assistant", "Lone answer."), (3, 7, "u", "Thanks!")]


def _report(spark, rows, **kwargs):
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS id", "2 AS digest")
    return {r.conv_id: r for r in t.repair_report(frame, **kwargs).collect()}


def test_report_of_odd_conversations(spark):
    found = _report(spark, ROWS, conversations=spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (1,)], "conv_id long"))
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (2, 1, 1, 1, 1)
    assert (found[1].audit, found[1].cost) == ("KKDKD", 11)
    digest = hashlib.sha256("system:Be brief.\nuser:Hello?\nassistant:Hi".encode()).hexdigest()
    assert found[1].repaired_sha256 == digest
    assert (found[2].audit, found[2].cost, found[2].gaps) == ("D", 4, 0)
    assert (found[None].audit, found[None].repaired_sha256) == ("KR", hashlib.sha256(b"user:One.\nassistant:Two.").hexdigest())
    assert (found[3].audit, found[3].cost, found[3].gaps) == ("IKKI", 6, 6)
    assert (found[4].audit, found[4].cost, found[4].repaired_sha256) == ("", 0, hashlib.sha256().hexdigest())
    assert _report(spark, []) == {}


def test_long_conversation_runs_over_many_batches(spark):
    rows = [(9, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(25_000)] + [(8, 0, "user", "x." * 3_000_000)]
    found = _report(spark, rows)
    cost, edits = t.cheapest_edits(bytes([t.USER if i % 3 else t.ASSISTANT for i in range(25_000)]))
    assert (found[9].cost, found[9].audit) == (cost, edits) and found[8].audit == "KI"
