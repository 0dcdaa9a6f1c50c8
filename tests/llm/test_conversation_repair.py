"""Conversation repair against an exhaustive search for the cheapest edits.

The turns are made up here, with blank, repeated and cut ones among them on purpose."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from sheetwise.llm import conversation_repair

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAME = {"u": "user", "a": "assistant"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    out = []
    for i, (role, text) in enumerate(turns):
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in turns[:i] else "" if end in ".!?" else "truncated")
    return out


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and digest, the cheapest first and then the least edits."""
    found = faults(turns)
    heap, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest()
        if (i, state) in seen:
            continue
        seen.add((i, state))
        to = NEXT[state]
        heapq.heappush(heap, (cost + 5, edits + "I", i, to, (*out, f"{NAME[to]}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, out))
            if found[i] not in ("blank", "duplicate"):
                cut = 5 * (found[i] == "truncated")
                heapq.heappush(heap, (cost + cut + 1, edits + "R", i + 1, to, (*out, f"{NAME[to]}:{text}")))
                if role[:1] == to or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + cut, edits + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("chunk", [2, 4096])
def test_equals_exhaustive_search(spark, monkeypatch, chunk):
    """Chunks of two turns make every conversation depend on many others' costs and states."""
    monkeypatch.setattr(conversation_repair, "TURNS_IN_CHUNK", chunk)
    rng = random.Random(chunk)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["", " \n", "cut", "Fine.", "Well?\n", "é!"]
    talks = {i: [(rng.choices(roles, [5, 5, 1, 1, 1])[0], rng.choice([*texts, f"Turn {k}."])) for k in range(rng.randint(1, 12))] for i in range(120)}
    talks[500] = [(("user", "assistant")[k % 2], f"Turn {k}.") for k in range(60)]
    rows = [(i, 2 * k, role, text, 1) for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = conversation_repair.repair(spark, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int"))
    want = {}
    for i, turns in talks.items():
        found, initials = faults(turns), [role[:1] for role, _ in turns]
        cost, edits, digest = cheapest(turns)
        want[i] = (len(turns) - 1, *map(found.count, ("blank", "duplicate", "truncated")),
                   sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, digest)
    assert {r["conv_id"]: tuple(r)[1:] for r in got.collect()} == want


def test_nulls_and_no_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert conversation_repair.repair(spark, spark.createDataFrame([], schema)).collect() == []
    rows = [(1, None, None, None), (1, None, "user", "Hello."), (None, 1, "user", "Lost."), (2, 3, "assistant", None)]
    got = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair(spark, spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (0, 1, 0, 0, 1, 4, "DD"), 2: (0, 1, 0, 0, 0, 2, "D")}
