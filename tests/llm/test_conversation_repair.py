"""Repairs of conversations against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from shopstream.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, talk string"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Least cost, then ASCII-least letters, over all edits that put ``(role, text, fault)`` in order."""
    states, heap, seen = {"s": 1, "u": 2, "a": 3}, [(0, "", 0, 0, ())], set()
    while heap:
        cost, letters, i, state, out = heapq.heappop(heap)
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i == len(rows) and state in (0, 3):
            return cost, letters, out
        other = "uuau"[state]
        heapq.heappush(heap, (cost + 5, letters + "I", i, states[other], (*out, (NAMES[other], ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, state, out))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                if role[:1] == other or (role[:1] == "s" and state == 0):
                    heapq.heappush(heap, (cost + cut, letters + "K", i + 1, states[role[0]], (*out, (role, text))))
                heapq.heappush(heap, (cost + cut + 1, letters + "R", i + 1, states[other], (*out, (NAMES[other], text))))


def by_search(rows):
    rows = sorted(((turn, role or " ", text or " ") for _, turn, role, text, *_ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    turns, said, faults = {r[0] for r in rows} - {None}, set(), []
    for _, role, text in rows:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in said else "truncated" if shown[-1] not in ".!?" else "")
        said.add((role, text))
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, letters, out = cheapest([(role, text, fault) for (_, role, text), fault in zip(rows, faults, strict=True)])
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal,
            cost, letters, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest())


def made_up_conversations():
    """Made up for the test: short and long conversations with every kind of fault."""
    rng, rows = random.Random(7), []
    for talk in [None, *range(60)]:
        for turn in range(400 if talk == 9 else rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice([f"Hello {turn}.", f"And {turn}", "Yes.", "", " \t", None, f"Is it {turn}? ", str(turn % 3) + "é" * 70 + "!"])
            rows += [(talk, rng.choice([turn, turn, turn + 3, None]), role, text, "own", "column")] * rng.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("bits", [16, 3])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(repair, "SLICE_BITS", bits)  # with few bits, conversations lie in several slices
    rows = made_up_conversations()
    got = {r[0]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == {talk: by_search([r for r in rows if r[0] == talk]) for talk in {r[0] for r in rows}}


def test_repaired_turns(spark):
    # made up: the second user turn is under the wrong role, and the last answer is missing
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Who are you?"), (1, 3, "assistant", "A test."), (1, 4, "user", "Bye."), (2, 0, "user", "")]
    got = repair.repair(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("conv_id", "place", "step").collect()
    assert [(r.conv_id, r.role, r.text) for r in got] == [(1, "user", "Hi."), (1, "assistant", "Hello."), (1, "user", "Who are you?"), (1, "assistant", "A test.")]


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair.repair(none).collect() == repair.repair_report(none).collect() == []
