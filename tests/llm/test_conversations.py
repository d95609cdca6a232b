"""Conversation repair against a search through all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from fleetlake.llm import conversations
from fleetlake.llm.conversations import conversation_repairs, repaired_turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, _group string, audit string"


def cheapest(turns):
    """Faults, price, edits and lines of the cheapest repair, found by trying edits in the order of their price."""
    seen, kinds, faults = set(), [], {"b": 0, "d": 0, "t": 0}
    for role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        kinds.append("b" if not end else "d" if (role, text) in seen else "k" if end in ".!?" else "t")
        seen.add((role, text))
        if kinds[-1] != "k":
            faults[kinds[-1]] += 1
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, initials, lines = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return *faults.values(), cost, edits, "\n".join(lines)
        if (at, initials) in done:
            continue
        done.add((at, initials))
        options = [(5, "I", at, r, "") for r in ("user", "assistant") if len(initials) < len(turns) + 2]
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, initials, lines))
            if kinds[at] in "kt":
                more = 5 * (kinds[at] == "t")
                options += [(1 + more, "R", at + 1, r, text) for r in ("user", "assistant")]
                options += [(more, "K", at + 1, role, text)] if role else []
        for price, edit, to, role, text in options:
            if re.fullmatch("s?(ua)*u?", initials + role[0]):
                heapq.heappush(heap, (cost + price, edits + edit, to, initials + role[0], (*lines, f"{role}:{text}")))


def expected(rows):
    turns = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    numbers = [t[1] for t in turns if t[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    blank, duplicate, truncated, cost, edits, text = cheapest([t[2:] for t in turns])
    return (gaps, blank, duplicate, truncated, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()), text


def test_repairs_equal_a_search_through_all_edits(spark, monkeypatch):
    monkeypatch.setattr(conversations, "HELD_BYTES", 8)
    rng = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "well", "", None, "b?", "  ", "c. \n", "d.", "é.", "f.", "g."]
    rows = {c: [(rng.choice([None, 0, 1, 1, 2, 3, 5, 8]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(8))]
            for c in [None, *range(300)]}
    turns = spark.createDataFrame([(c, *r, "x", "y") for c, all_rows in rows.items() for r in all_rows], SCHEMA)
    known = spark.createDataFrame([(c,) for c in rows], "conv_id bigint")
    repairs = conversation_repairs(turns, known)
    got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    want = {c: expected(r) for c, r in rows.items()}
    assert got == {c: w[0] for c, w in want.items()}
    lines = {}
    for r in repaired_turns(turns, repairs).orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert {c: "\n".join(x) for c, x in lines.items()} == {c: w[1] for c, w in want.items() if w[1]}


def test_a_long_conversation_is_read_in_pieces():
    one = conversations._Conversation("a")
    turns = [(k, True, "user" if k % 2 == 0 else "assistant", f"Text {k % 900}.", "", f"{k % 900:032x}") for k in range(2000)]
    held = conversations.HELD_TEXTS, conversations.HELD_BYTES
    conversations.HELD_TEXTS, conversations.HELD_BYTES = 100, 64
    try:
        for turn in turns:
            one.add(*turn)
        report = one.report()
    finally:
        conversations.HELD_TEXTS, conversations.HELD_BYTES = held
    assert report[1:7] == (0, 0, 1100, 0, 0, 2200) and report[7] == "K" * 900 + "D" * 1100


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_repairs(empty).count() == 0 and repaired_turns(empty, conversation_repairs(empty)).count() == 0
