"""Repair of the structure of conversations, by the cheapest edits.

A well-formed conversation is empty or has an optional system turn and then user and assistant turns in pairs. Turns
may be kept, given another role or deleted, and empty turns may be inserted, each at a price; dynamic programming
finds the cheapest edits.

Rows are dealt out by conversation and sorted by turn, so a task reads each conversation once, from its first turn to its
last, whatever its length. Across Arrow batches it carries only the best way to each of four states (nothing yet, or
the role of the last turn), with a running digest of the conversation as repaired that way. The choices at each turn
take four bytes; those of giant conversations, and the digests of texts met, go to temporary files that the task deletes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import inf
from tempfile import SpooledTemporaryFile, TemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import ready
from fleetlake.llm.textblocks import WHITE_SPACE

#: The price of each edit (keep, change the role, delete, insert), and of a truncated turn that stays.
PRICES, TRUNCATED_PRICE = {"K": 0, "R": 1, "D": 2, "I": 5}, 5
#: Bytes of choices, and digests of texts, that a task holds in memory for one conversation.
HELD_BYTES, HELD_TEXTS = 1 << 24, 500_000

_ROLES = {"u": "user", "a": "assistant"}
#: The states (nothing yet, after a system, user or assistant turn), and the role that a new turn takes in each.
_STATES, _NEXT = "-sua", {"-": "u", "s": "u", "u": "a", "a": "u"}
#: Everything that can happen up to a turn, from each state: no insertion, one or two, then an edit of the turn.
_MOVES = [(state, inserted + edit) for state in range(4) for inserted in ("", "I", "II") for edit in "DKR"]

_REPORT = ("_group string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
           "audit string, repaired_sha256 string")


def _inserted(state: str, edits: str) -> str:
    for _ in range(edits.count("I")):
        state = _NEXT[state]
    return state


@cache
def _step(costs: tuple, order: tuple, initial: str, truncated: bool, delete: bool) -> tuple[tuple, tuple, float, bytes]:
    """The best way to each state after one more turn: costs above the least one, the order of the ways' edits
    as text, the least cost, and the move that led to each state.

    Two ways with equal edits lead to the same state, and neither's edits begin with all of the other's, so their order stays
    whatever follows.
    """
    best = [(inf, 0, "", 0)] * 4
    for number, (state, edits) in enumerate(_MOVES):
        before, edit = _inserted(_STATES[state], edits), edits[-1]
        if edit == "D":
            after = before
        elif delete or (edit == "K" and initial != _NEXT[before] and (initial, before) != ("s", "-")):
            continue
        else:
            after = initial if edit == "K" else _NEXT[before]
        cost = costs[state] + sum(PRICES[e] for e in edits) + (TRUNCATED_PRICE if truncated and edit != "D" else 0)
        to = _STATES.index(after)
        if cost < inf:
            best[to] = min(best[to], (cost, order[state], edits, number))
    least = min(b[0] for b in best)
    ranks = sorted(range(4), key=lambda k: best[k][1:3])
    return (tuple(b[0] - least for b in best), tuple(ranks.index(k) for k in range(4)), least, bytes(b[3] for b in best))


class _Texts:
    """Digests met so far. Beyond a number they go to temporary files in sorted runs."""

    def __init__(self) -> None:
        self.held, self.runs = set(), []

    def met(self, digest: str) -> bool:
        """Whether the digest was there before; it is from now on."""
        if digest in self.held:
            return True
        for run in self.runs:
            at = np.searchsorted(run, digest.encode())
            if at < len(run) and run[at] == digest.encode():
                return True
        self.held.add(digest)
        if len(self.held) > HELD_TEXTS:
            with TemporaryFile() as file:
                np.sort(np.array(list(self.held), "S32")).tofile(file)
                file.flush()
                self.runs.append(np.memmap(file, "S32", "r"))
            self.held = set()
        return False


class _Conversation:
    def __init__(self, group: str) -> None:
        self.group, self.texts, self.turns, self.first, self.last, self.role = group, _Texts(), 0, 0, 0, None
        self.faults, self.illegal, self.cost = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, 0
        self.costs, self.order, self.digests = (0, inf, inf, inf), (0, 1, 2, 3), [hashlib.sha256()] * 4
        self.moves = SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int, timed: bool, role: str, text: str, fault: str, digest: str) -> None:
        if timed and (not self.turns or turn != self.last):
            self.first, self.last, self.turns = turn if not self.turns else self.first, turn, self.turns + 1
        if self.texts.met(digest) and fault != "blank":
            fault = "duplicate"
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.costs, self.order, least, moves = _step(self.costs, self.order, initial, fault == "truncated", fault in ("blank", "duplicate"))
        self.cost += least
        self.moves.write(moves)
        self.digests = [self.repaired(*_MOVES[move], role, text) if cost < inf else None for cost, move in zip(self.costs, moves)]

    def repaired(self, state: int, edits: str, role: str, text: str):
        """The digest of the conversation up to here, after the edits."""
        digest = self.digests[state]
        if edits == "D":
            return digest
        digest, state = digest.copy(), _STATES[state]
        for edit in edits:
            if edit != "D":
                line = f"{role}:{text}" if edit == "K" else f"{_ROLES[_NEXT[state]]}:{text if edit == 'R' else ''}"
                digest.update((line if state == "-" else "\n" + line).encode())
                state = _NEXT[state] if edit != "K" else role[0]
        return digest

    def report(self) -> tuple:
        """The row for this conversation; edits are read back from the last turn to the first."""
        ends = [(cost + PRICES["I"] * n, rank, "I" * n, state) for state, (cost, rank) in enumerate(zip(self.costs, self.order))
                for n in range(3) if _inserted(_STATES[state], "I" * n) in "-a" and cost < inf]
        cost, _, inserted, state = min(ends)
        digest = self.repaired(state, inserted or "D", "", "").hexdigest()
        edits, end = [inserted], self.moves.tell()
        while end:
            start = max(0, end - HELD_BYTES)
            self.moves.seek(start)
            block = self.moves.read(end - start)
            for at in range(len(block) - 4, -1, -4):
                state, edit = _MOVES[block[at + state]]
                edits.append(edit)
            end = start
        self.moves.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.group, gaps, *self.faults.values(), self.illegal, self.cost + cost, "".join(reversed(edits)), digest)


def _reports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in _REPORT.split(", ")]
    now = None
    for batch in batches:
        ended = []
        for group, known, *turn in zip(*(batch[c].tolist() for c in batch.columns)):
            if now is None or now.group != group:
                if now is not None:
                    ended.append(now.report())
                now = _Conversation(group)
            if not known:
                now.add(*turn)
        yield pd.DataFrame(ended, columns=columns)
    if now is not None:
        yield pd.DataFrame([now.report()], columns=columns)


def _group(conversation: Column) -> Column:
    return F.coalesce(F.concat(F.lit(":"), conversation.cast("string")), F.lit(""))


def _in_order(turns: DataFrame, first: DataFrame) -> DataFrame:
    """Turns dealt out by conversation and sorted, after the rows of ``first`` for the same conversation."""
    rows = turns.unionByName(first, allowMissingColumns=True)
    return rows.repartition("_group").sortWithinPartitions("_group", F.desc("_known"), F.col("_timed"), "_turn", "_role", "_text")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    return turns.select(_group(F.col("conv_id")).alias("_group"), F.lit(False).alias("_known"), F.coalesce("turn", F.lit(0)).cast("bigint").alias("_turn"),
                        F.col("turn").isNotNull().alias("_timed"), role.alias("_role"), text.alias("_text"))


def conversation_repairs(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``) and of ``known`` (``conv_id``): ``conv_id, gaps,
    blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``.

    A null role or text counts as one space, and turns without a number come first; turns with the same number are taken by
    role and text. A turn whose role is an empty text can't keep it. ``gaps`` counts missing turn numbers. Each turn has at most one fault: it is blank, has the role and text of an
    earlier turn, or doesn't end in ``.``, ``!`` or ``?``. Blank and repeated turns must go. ``illegal`` counts neighbours whose roles don't
    follow each other. ``audit`` holds the edits in order: K keeps a turn, R makes it the user's or the assistant's, D deletes it, I
    inserts an empty one; of equally cheap edits the first in ASCII order are taken. ``repaired_sha256`` is the digest of the lines
    ``role:text`` that remain. A conversation without turns has zeros and no edits. Other columns are ignored.
    """
    ready(turns.sparkSession)
    white_space = F.lit(WHITE_SPACE.decode())
    last = F.substring(F.rtrim(F.col("_text"), white_space), -1, 1)
    fault = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "").otherwise("truncated")
    rows = _turns(turns).withColumn("_fault", fault).withColumn(
        "_digest", F.md5(F.concat(F.length("_role").cast("string"), F.lit(":"), "_role", "_text")))
    ids = (turns if known is None else known).select(_group(F.col("conv_id")).alias("_group")).distinct().withColumn("_known", F.lit(True))
    filled = _in_order(rows, ids).select(
        "_group", "_known", F.coalesce("_turn", F.lit(0)).alias("_turn"), F.coalesce("_timed", F.lit(False)).alias("_timed"), "_role", "_text", "_fault", "_digest")
    reports = filled.mapInPandas(_reports, _REPORT)
    return reports.select(_id(turns), *(c for c in reports.columns if c != "_group"))


def _id(turns: DataFrame) -> Column:
    return F.expr("if(_group = '', null, substring(_group, 2))").cast(turns.schema["conv_id"].dataType).alias("conv_id")


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["_group", "place", "role", "text"]
    now, audit, at, place, state = None, "", 0, 0, "-"
    for batch in batches:
        out = []

        def inserted() -> None:
            nonlocal at, place, state
            while at < len(audit) and audit[at] == "I":
                state = _NEXT[state]
                out.append((now, place, _ROLES[state], ""))
                at, place = at + 1, place + 1

        for group, edits, role, text in zip(*(batch[c].tolist() for c in batch.columns)):
            if edits is not None:
                now, audit, at, place, state = group, edits, 0, 0, "-"
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = role[0] if edit == "K" else _NEXT[state]
                    out.append((group, place, role if edit == "K" else _ROLES[state], text))
                    place += 1
            inserted()
        yield pd.DataFrame(out, columns=columns)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The conversations after the edits: ``conv_id, place, role, text``, with places from 0.

    ``repairs`` is what ``conversation_repairs`` returned for the same turns (``conv_id, audit``).
    """
    ready(turns.sparkSession)
    audits = repairs.select(_group(F.col("conv_id")).alias("_group"), F.lit(True).alias("_known"), F.col("audit").alias("_edits"))
    ordered = _in_order(_turns(turns), audits).select("_group", "_edits", "_role", "_text")
    edited = ordered.mapInPandas(_edited, "_group string, place bigint, role string, text string")
    return edited.select(_id(turns), "place", "role", "text")
