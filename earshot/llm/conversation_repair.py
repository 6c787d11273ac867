"""Repair of conversations by the cheapest edits that make their turns alternate.

A sound conversation is empty, or an optional system turn and then pairs of a user
and an assistant turn. Edits, and their costs, are keeping a turn (0), giving it the other role (2), deleting
it (3) and inserting an empty turn (2). Blank and repeated turns must go; a cut-off turn that stays costs 1 more.
The audit names the edits in order (K, R, D, I); of all cheapest repairs the one with the least audit is taken.

1. Turns are sorted by conversation and cut into segments of bounded size, each a row from here on,
   so a conversation of any length is spread over tasks.
2. In each segment a cost table gives the cheapest way from every state in which it can be entered to every state in which
   it can be left. The optimal edits form a graph of (turn, state) nodes. Its nodes are ranked by the audit that starts at them:
   first by one letter, then by two, four, eight, each time from the ranks of a node and of the one that a pointer of half the length reaches.
3. Costs and ranks of its segments decide through which states a conversation passes.
4. The doubled pointers then give the edits of each segment, all steps at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.common import GAPS, join_rows
from earshot.session import materialize

LETTERS = np.frombuffer(b"-DIKR", np.uint8)
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
DELETE_COST, INSERT_COST, REROLE_COST = 3, 2, 2
NEVER = 1 << 40
# States: nothing yet, after a system turn, after a user turn, after an assistant turn; a fifth one has no way out.
INITIALS = {"s": 1, "u": 2, "a": 3}
AFTER_KEPT = np.array([[4, 1, 2, 4], [4, 4, 2, 4], [4, 4, 4, 3], [4, 4, 2, 4]])  # by state, then initial of the turn's role
AFTER_NEW = np.array([2, 2, 3, 2])  # an inserted or reroled turn takes the only role that fits
NEW_ROLE = np.array(["", "", "user", "assistant"], object)
MISSING_AT_END = [0, 2, 1, 0]
LEGAL = {(1, 2), (2, 3), (3, 2)}


class Plan(NamedTuple):
    """Cost to go, next letter and next node of every node (turn, state, exit), flattened in this order."""

    cost: np.ndarray
    letter: np.ndarray
    following: np.ndarray


def plan(initial: np.ndarray, keep_cost: np.ndarray, at: np.ndarray, ends: np.ndarray) -> Plan:
    """Cheapest ways through segments of turns (segment g holds turns ``at[g]`` to ``at[g + 1]``).

    ``ends`` has the cost of ending segment g in a state, for each exit: shape (segments, 5, exits).
    Each segment has one more node than turns.
    """
    size = np.diff(at)
    exits = ends.shape[2]
    cost = np.full((len(initial) + len(size), 5, exits), NEVER)
    cost[at[1:] + np.arange(len(size))] = ends

    def options(turn: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        after, kept = cost[node + 1], keep_cost[turn][:, None, None]
        to = AFTER_KEPT.T[initial[turn]][:, :, None]
        return after[:, :4] + DELETE_COST, np.take_along_axis(after, to, 1) + kept, after[:, AFTER_NEW] + kept + REROLE_COST

    longest = np.argsort(-size, kind="stable")
    for back in range(1, int(size.max(initial=0)) + 1):
        g = longest[:np.searchsorted(-size[longest], -back, "right")]
        turn = at[g + 1] - back
        best = np.minimum.reduce(options(turn, turn + g))
        for _ in range(3):
            best = np.minimum(best, best[:, AFTER_NEW] + INSERT_COST)
        cost[turn + g, :4] = best

    turn = np.arange(len(initial))
    node = turn + np.repeat(np.arange(len(size)), size)
    now = cost[node, :4]
    delete, keep, rerole = options(turn, node)
    letter = np.zeros((len(cost), 4, exits), np.int64)
    letter[node] = np.where(now >= NEVER, 0, np.select(
        [delete == now, now[:, AFTER_NEW] + INSERT_COST == now, keep == now, rerole == now], [DELETE, INSERT, KEEP, REROLE]))
    state = np.arange(4)[None, :, None]
    initials = np.zeros(len(cost), np.int64)
    initials[node] = initial
    to = np.select([letter == KEEP, letter >= INSERT], [AFTER_KEPT.T[initials][:, :, None] + 0 * letter, AFTER_NEW[state] + 0 * letter], state)
    row = np.arange(len(cost))[:, None, None] + ((letter != 0) & (letter != INSERT))
    return Plan(cost, letter.ravel(), ((row * 4 + to) * exits + np.arange(exits)).ravel())


def ranked(letter: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rank of each node by the letters from it to the end, and pointers that skip 1, 2, 4, ... letters."""
    rank, skips = letter, [following]
    while True:
        rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[skips[-1]], return_inverse=True)[1]
        further = skips[-1][skips[-1]]
        if np.array_equal(further, skips[-1]):
            return rank, skips
        skips.append(further)


def _lists(at: np.ndarray, values) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), values if isinstance(values, pa.Array) else pa.array(values))


SEGMENT = """conversation {0}, place long, initial array<int>, keep_cost array<long>, role array<string>, mark array<long>, costs array<long>, ranks array<long>,
    blank long, duplicate long, truncated long, illegal long, turns long, low long, high long"""


def _segments(b: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each conversation's turns in a batch of sorted turns."""
    of = b.column(0).dictionary_encode("encode").indices.to_numpy()
    initial, fault = (b.column(k).to_numpy() for k in (2, 3))
    new = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
    at = np.append(new, len(of))
    keep_cost = np.array([0, NEVER, NEVER, 1])[fault]
    ends = np.full((len(new), 5, 4), NEVER)
    ends[:, np.arange(4), np.arange(4)] = 0
    found = plan(initial, keep_cost, at, ends)
    rank, _ = ranked(found.letter, found.following)
    first = new + np.arange(len(new))

    inner = np.concatenate([[False], of[1:] == of[:-1]])
    fits = np.zeros((4, 4), bool)
    fits[tuple(zip(*LEGAL))] = True
    illegal = inner & ~fits[np.roll(initial, 1), initial]
    known = ~b.column(6).is_null().to_numpy(zero_copy_only=False)
    turn = b.column(6).fill_null(0).to_numpy()
    next_turn = known & ~(inner & np.roll(known, 1) & (np.roll(turn, 1) == turn))
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), new)
    high = np.maximum.reduceat(np.where(known, turn, np.iinfo(np.int64).min), new)
    counts = [np.add.reduceat(x.astype(np.int64), new) for x in (fault == 1, fault == 2, fault == 3, illegal, next_turn)]
    sixteen = np.arange(0, 16 * len(new) + 1, 16)
    return pa.RecordBatch.from_arrays(
        [b.column(0).take(pa.array(new)), b.column(1).take(pa.array(new)), _lists(at, b.column(2)), _lists(at, keep_cost), _lists(at, b.column(4)),
         _lists(at, b.column(5)), _lists(sixteen, found.cost[first, :4].ravel()), _lists(sixteen, rank.reshape(-1, 16)[first].ravel()),
         *map(pa.array, (*counts, low, high))],
        names=["conversation", "place", "initial", "keep_cost", "role", "mark", "costs", "ranks", "blank", "duplicate", "truncated", "illegal",
               "turns", "low", "high"])


PASSAGE = "conversation {0}, gaps long, illegal long, cost long, passages array<struct<place:long,entry:int,exit:int,missing:int>>"


def _passages(segments: list[dict]) -> tuple[int, int, int, list[tuple]]:
    """Gaps, illegal neighbours and cost of a conversation, and how it passes through its segments, given in order."""
    to_go = [INSERT_COST * m for m in MISSING_AT_END]
    choices = []
    for s in reversed(segments):
        exits = [min((s["costs"][4 * i + t] + to_go[t], s["ranks"][4 * i + t], t) for t in range(4)) for i in range(4)]
        choices.append([t for _, _, t in exits])
        to_go = [min(c, NEVER) for c, _, _ in exits]
    state, passages = 0, []
    for s, exits in zip(segments, reversed(choices)):
        passages.append((s["place"], state, exits[state], 0))
        state = exits[state]
    passages[-1] = (*passages[-1][:3], MISSING_AT_END[state])
    illegal = sum(s["illegal"] for s in segments) + sum((a["last"], b["first"]) not in LEGAL for a, b in zip(segments, segments[1:]))
    dated = [s for s in segments if s["turns"]]
    turns = sum(s["turns"] for s in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
    return (dated[-1]["high"] - dated[0]["low"] + 1 - turns if dated else 0), illegal, to_go[0], passages


def _edits(b: pa.RecordBatch) -> pa.RecordBatch:
    """The audit of each segment and its repaired turns."""
    initial, cost, role, mark = (b.column(k).flatten() for k in (2, 3, 4, 5))
    at = np.concatenate([[0], np.cumsum(b.column(2).value_lengths().to_numpy())])
    entry, leave, missing = (b.column(k).to_numpy().astype(np.int64) for k in (6, 7, 8))
    segments = np.arange(len(entry))
    ends = np.full((len(entry), 5, 1), NEVER)
    ends[segments, leave] = 0
    found = plan(initial.to_numpy(), cost.to_numpy(), at, ends)
    _, skips = ranked(found.letter, found.following)
    start = (at[:-1] + segments) * 4 + entry
    length = (found.letter > 0).astype(np.int64)
    for skip in skips:
        length = length + length[skip]
    steps = length[start]
    first = np.concatenate([[0], np.cumsum(steps)])
    step = np.arange(first[-1]) - np.repeat(first[:-1], steps)
    node = np.repeat(start, steps)
    for k, skip in enumerate(skips):
        node = np.where(step >> k & 1, skip[node], node)
    letter, state = found.letter[node], node % 4
    turn = node // 4 - np.repeat(segments, steps)

    # Turns missing at the end of a conversation follow the last edit of its last segment.
    total = np.concatenate([[0], np.cumsum(steps + missing)])
    own = np.arange(first[-1]) + np.repeat(total[:-1] - first[:-1], steps)
    audit = np.full(total[-1], INSERT)
    audit[own] = letter
    new_role = np.full(total[-1], "assistant", object)
    new_role[total[1:][missing == 2] - 2] = "user"
    new_role[own] = NEW_ROLE[AFTER_NEW[state]]
    source = np.full(total[-1], -1)
    source[own] = np.where(letter == INSERT, -1, turn)
    stays = audit != DELETE
    kept = np.concatenate([[0], np.cumsum(stays)])[total]
    source = pa.array(source[stays], mask=source[stays] < 0)
    old_role, old = role.take(source), pa.array(audit[stays] == KEEP)
    letters = LETTERS[audit]
    texts = pa.StringArray.from_buffers(len(entry), pa.py_buffer(total.astype(np.int32)), pa.py_buffer(letters))
    return pa.RecordBatch.from_arrays(
        [b.column(0), b.column(1), texts, _lists(kept, pc.if_else(old, old_role, pa.array(new_role[stays], pa.string()))),
         _lists(kept, old_role), _lists(kept, mark.take(source))], names=["conversation", "place", "audit", "role", "old_role", "mark"])


def _report(routes: DataFrame, edited: DataFrame) -> DataFrame:
    parts = F.sort_array(F.collect_list(F.struct("place", "audit")))
    audits = edited.groupBy("conversation").agg(F.array_join(F.transform(parts, lambda p: p["audit"]), "").alias("audit"))
    return join_rows(routes, audits, ["conversation"], "inner").select(
        F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(given: DataFrame, edited: DataFrame) -> DataFrame:
    before = Window.partitionBy("conversation").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    kept = edited.withColumn("start", F.coalesce(F.sum(F.size("role")).over(before), F.lit(0))).select(
        "conversation", "start", F.posexplode(F.arrays_zip(F.col("role").alias("new_role"), F.col("old_role").alias("role"), "mark")).alias("k", "t"))
    kept = kept.select("conversation", (F.col("start") + F.col("k")).alias("turn"), "t.*")
    texts = given.groupBy("conversation", "role", "mark").agg(F.first("text").alias("text"))
    return join_rows(kept, texts, ["conversation", "role", "mark"]).select(
        F.col("conversation").alias("conv_id"), "turn", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repairs conversations of ``conv_id``, ``turn``, ``role`` and ``text``; returns a report and the repaired turns.

    The report has for each conversation ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first
    fault), ``illegal`` (neighbours whose roles don't fit), ``cost`` and ``audit``. The repaired turns have ``conv_id``, ``turn`` (from 0),
    ``role`` and ``text``.

    Turns are taken by number, those without one first, and at equal numbers by role and a hash of the text. NULL texts are blank, and a
    NULL role is one that fits nowhere. Rows without a ``conv_id`` are one conversation. Other columns are ignored.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    given = turns.select(F.col("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    words = F.btrim("text", F.lit(GAPS))
    initial = F.lit(0)
    for letter, code in INITIALS.items():
        initial = F.when(F.col("role").startswith(letter), code).otherwise(initial)
    coded = materialize(given.select(
        "conversation", "turn", "role", "mark", initial.alias("initial"), F.monotonically_increasing_id().alias("at"),
        F.when(words == "", 1).when(~F.right(words, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("fault")), "turns")
    same = ["conversation", "role", "mark"]
    repeated = (coded.groupBy(*same).agg(F.min(F.struct("turn", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
                .select(*same, F.col("first.at").alias("first")))
    again = F.coalesce(F.col("at") != F.col("first"), F.lit(False)) & (F.col("fault") != 1)
    order = ["conversation", "turn", "role", "mark", "at"]
    placed = (join_rows(coded, repeated, same).withColumn("fault", F.when(again, 2).otherwise(F.col("fault")))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conversation", F.monotonically_increasing_id().alias("place"), "initial", "fault", "role", "mark", "turn"))
    segments = materialize(placed.mapInArrow(lambda batches: (_segments(b) for b in batches if b.num_rows), SEGMENT.format(conv_type)), "segments")

    sums = ("blank", "duplicate", "truncated")
    routes = segments.groupBy("conversation").agg(
        F.sort_array(F.collect_list(F.struct("place", "costs", "ranks", "illegal", "turns", "low", "high", F.get("initial", F.lit(0)).alias("first"),
                                             F.element_at("initial", -1).alias("last")))).alias("parts"), *(F.sum(c).alias(c) for c in sums))
    fields = PASSAGE.format(conv_type) + ", blank long, duplicate long, truncated long"

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [_passages(parts) for parts in b.column(1).to_pylist()]
            gaps, illegal, cost, passages = zip(*found) if found else ((), (), (), ())
            kind = pa.list_(pa.struct([("place", pa.int64()), *((n, pa.int32()) for n in ("entry", "exit", "missing"))]))
            rows = [[dict(zip(("place", "entry", "exit", "missing"), p)) for p in ps] for ps in passages]
            yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(x, pa.int64()) for x in (gaps, illegal, cost)), pa.array(rows, kind), *b.columns[2:]],
                                             names=["conversation", "gaps", "illegal", "cost", "passages", *sums])

    routes = materialize(routes.mapInArrow(route, fields), "routes")
    passed = segments.select("conversation", "place", "initial", "keep_cost", "role", "mark").join(
        routes.select(F.inline("passages")), "place").select("conversation", "place", "initial", "keep_cost", "role", "mark", "entry", "exit", "missing")
    edited = materialize(passed.mapInArrow(
        lambda batches: (_edits(b) for b in batches if b.num_rows),
        f"conversation {conv_type}, place long, audit string, role array<string>, old_role array<string>, mark array<long>"), "edits")
    return _report(routes, edited), _repaired(given, edited)
