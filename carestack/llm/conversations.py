"""Repair the structure of conversations at the least cost, and audit every edit.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Turns may be kept, given another role or deleted, and empty
turns may be inserted.  Blank turns and repeats must go.

After any turn a conversation is in one of four states: empty, after the system
turn, after a user turn, or after an assistant turn.  The cheapest edits are
found by divide and conquer: the costs of the first half, forward from its
start to each state, meet those of the second half, backward from its end.  The
cheapest state to cross in is chosen, of equally cheap ones that whose edits
come first in the alphabet, and both halves are solved between fixed states in
the same way.  Space is linear in the number of turns.

A conversation that lies in several partitions, or is very long, is stored as
blocks.  Each block is one more part to divide at, so the blocks are solved on
their own once it is known in which states they are crossed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestack.session import work_folder

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
# The state after one more turn that is free to choose its role.
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 40
# A conversation that reaches this many bytes of text in one partition is stored as blocks.
BLOCK_BYTES = 1 << 22

TURN = ("turn", "role", "text", "kind", "h1", "h2")
TURN_TYPE = "struct<turn: bigint, role: string, text: string, kind: int, h1: bigint, h2: bigint>"
COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
REPORT = "gaps bigint, " + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, repaired_sha256 string"
PIECE = ("low bigint, high bigint, turns bigint, first bigint, last bigint, "
         + ", ".join(f"{c} bigint" for c in COUNTS) + ", audit string, lines array<string>")

# The kind of a turn is the first letter of its role, s, u, a or another, plus four times its first fault.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
# First letters of neighbours that may follow each other: s u, u a, and a u.
LEGAL = (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)


def _edits(kind: int, state: int) -> Iterator[tuple[int, int, str, list[str], str | None]]:
    """All useful ways to edit a turn: state after it, cost, audit, roles inserted before it, and its new role.

    The role is empty where the turn keeps its own, and None where it is deleted.
    """
    fault, letter = divmod(kind, 4)
    for inserts in range(3):
        put = []
        at = state
        for _ in range(inserts):
            at = NEXT[at]
            put.append(ROLES[at])
        cost, audit = inserts * INSERT, "I" * inserts
        yield at, cost + DELETE, audit + "D", put, None
        if fault in (SOUND, TRUNCATED):
            cost += CUT_SHORT * (fault == TRUNCATED)
            own = {0: SYSTEM, 1: USER, 2: ASSISTANT}.get(letter)
            if own == NEXT[at] or (own == SYSTEM and at == EMPTY):
                yield own, cost + KEEP, audit + "K", put, ""
            yield NEXT[at], cost + REROLE, audit + "R", put, ROLES[NEXT[at]]


def _single_turns() -> tuple[np.ndarray, np.ndarray, dict]:
    """Costs and order of audits of one turn, by kind and the states around it, and the edits themselves."""
    cost, order, edits = np.full((16, 4, 4), NEVER), np.zeros((16, 4, 4), np.int64), {}
    for kind, state in product(range(16), range(4)):
        for after, price, audit, put, role in sorted(_edits(kind, state), key=lambda e: (e[1], e[2]), reverse=True):
            cost[kind, state, after] = price
            edits[kind, state, after] = audit, put, role
        reached = sorted((edits[kind, state, after][0], after) for after in range(4) if (kind, state, after) in edits)
        for place, (_, after) in enumerate(reached):
            order[kind, state, after] = place
    return cost, order, edits


TURN_COST, TURN_ORDER, TURN_EDITS = _single_turns()
# What is still to be inserted after the last turn.
ENDING = {EMPTY: [], SYSTEM: ["user", "assistant"], USER: ["assistant"], ASSISTANT: []}
END_COST = np.array([INSERT * len(ENDING[state]) for state in range(4)])


def _meet(forward: np.ndarray, order: np.ndarray, backward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best state to cross in, along the last axis, and the cost with the order of the first half's audit below it."""
    total = (forward + backward) * 4 + order
    best = total.argmin(-1)
    return best, np.take_along_axis(total, best[..., None], -1)[..., 0]


def _starts(group: np.ndarray) -> np.ndarray:
    """Where each group of neighbours starts."""
    return np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])


def halves(cost: np.ndarray, order: np.ndarray, group: np.ndarray) -> list[tuple]:
    """Costs of ever longer stretches, each made of two halves, up to one stretch for each group.

    ``cost[i, p, q]`` is that of part i from state p to state q, and ``order``
    ranks the audits from one p by alphabet.  Parts of a group are neighbours.
    """
    levels = []
    while True:
        start = _starts(group)
        place = np.arange(len(group)) - np.repeat(start, np.diff(np.append(start, len(group))))
        left = np.flatnonzero(place % 2 == 0)
        pair = np.append(place, 0)[left + 1] % 2 == 1
        levels.append((cost, order, left, pair))
        if not pair.any():
            return levels
        a, b = left[pair], left[pair] + 1
        # Axes: stretch, state before, state after, state between.
        between, best = _meet(cost[a][:, :, None], order[a][:, :, None], cost[b].transpose(0, 2, 1)[:, None])
        audit = best % 4 * 4 + order[b[:, None, None], between, np.arange(4)]
        cost, order, group = cost[left], order[left], group[left]
        cost[pair] = np.minimum(best // 4, NEVER)
        order[pair] = (audit[..., None, :] < audit[..., None]).sum(-1)


def cheapest_ends(levels: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The state in which each group ends on its cheapest way, and what that costs."""
    cost, order, _, _ = levels[-1]
    end, total = _meet(cost[:, EMPTY], order[:, EMPTY], END_COST)
    return end, total // 4


def crossings(levels: list[tuple], before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before and after every part, where those before and after each group are given."""
    for cost, order, left, pair in reversed(levels[:-1]):
        start, end = np.zeros(len(cost), np.int64), np.zeros(len(cost), np.int64)
        start[left], end[left] = before, after
        a, b = left[pair], left[pair] + 1
        between, _ = _meet(cost[a, before[pair]], order[a, before[pair]], cost[b, :, after[pair]])
        start[b], end[b], end[a] = between, after[pair], between
        before, after = start, end
    return before, after


def _pieces(turns: pa.Table, kind: np.ndarray, group: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[tuple]:
    """A row of ``PIECE`` for each group of turns that are crossed in these states."""
    start = _starts(group)
    end = np.append(start[1:], len(group)) - 1
    fault, letter = kind // 4, kind % 4
    same = group[1:] == group[:-1]
    illegal = same & ~np.isin(letter[:-1] * 4 + letter[1:], LEGAL)
    turn, known = turns["turn"].fill_null(0).to_numpy(), turns["turn"].is_valid().to_numpy()
    new = known & np.append(True, ~same | ~known[:-1] | (turn[1:] != turn[:-1]))
    # Turns without a number come first.
    low = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), start)
    add = lambda values: np.add.reduceat(values.astype(np.int64), start).tolist()
    audits, lines = [], []
    edited = zip(kind.tolist(), before.tolist(), after.tolist(), turns["role"].to_pylist(), turns["text"].to_pylist())
    for size in (end - start + 1).tolist():
        audit, kept = [], []
        for k, p, q, own, text in islice(edited, size):
            letters, put, role = TURN_EDITS[k, p, q]
            audit.append(letters)
            kept += [f"{r}:" for r in put]
            if role is not None:
                kept.append(f"{role or own}:{text}")
        audits.append("".join(audit))
        lines.append(kept)
    named = known[end].tolist()
    return list(zip([n if k else None for n, k in zip(low.tolist(), named)],
                    [n if k else None for n, k in zip(turn[end].tolist(), named)],
                    add(new), letter[start].tolist(), letter[end].tolist(),
                    *[add(fault == f) for f in (BLANK, DUPLICATE, TRUNCATED)], add(np.append(illegal, False)),
                    add(TURN_COST[kind, before, after]), audits, lines))


class Conversation:
    """Adds up the pieces of one conversation, in order, to a row of ``REPORT``."""

    def __init__(self):
        self.low = self.high = self.last = None
        self.turns, self.counts, self.audits = 0, [0] * len(COUNTS), []
        self.digest, self.any_line = hashlib.sha256(), False

    def add(self, low, high, turns, first, last, *rest) -> None:
        *counts, audit, lines = rest
        self.turns += turns - (low is not None and low == self.high)
        self.low, self.high = (low if self.low is None else self.low), (self.high if high is None else high)
        self.counts = [a + b for a, b in zip(self.counts, counts)]
        if self.last is not None:
            self.counts[COUNTS.index("illegal")] += self.last * 4 + first not in LEGAL
        self.last = last
        self.audits.append(audit)
        self._write(lines)

    def _write(self, lines: list[str]) -> None:
        if lines:
            self.digest.update(("\n" * self.any_line + "\n".join(lines)).encode())
            self.any_line = True

    def report(self, end: int) -> tuple:
        """The whole row, after the turns that are still missing in state ``end`` are inserted."""
        self._write([f"{role}:" for role in ENDING[end]])
        self.counts[COUNTS.index("cost")] += int(END_COST[end])
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return gaps, *self.counts, "".join(self.audits) + "I" * len(ENDING[end]), self.digest.hexdigest()


def _columns(rows: list[tuple], ddl: str) -> dict[str, pa.Array]:
    """Rows as Arrow columns of the types that a schema names."""
    types = {"bigint": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    names = [field.split(" ") for field in ddl.split(", ")]
    return {name: pa.array([row[i] for row in rows], types[kind]) for i, (name, kind) in enumerate(names)}


def _repeats(turns: pa.Table, group: np.ndarray) -> np.ndarray:
    """Kinds of turns, with those that repeat an earlier one of their group marked."""
    kind = turns["kind"].to_numpy().astype(np.int64)
    again = pd.DataFrame({"group": group, "h1": turns["h1"].to_numpy(), "h2": turns["h2"].to_numpy()}).duplicated()
    return np.where(again & (kind < DUPLICATE * 4), DUPLICATE * 4 + kind % 4, kind)


def _pack(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Report on conversations that lie wholly in a sorted partition, and store the others as blocks."""
    part, number, held, opened = TaskContext.get().partitionId(), 0, None, True

    def block(turns: pa.Table) -> pa.RecordBatch:
        kind = pa.array(_repeats(turns, np.zeros(len(turns), np.int64)), pa.int32())
        columns = [kind if name == "kind" else turns[name].combine_chunks() for name in TURN]
        packed = pa.ListArray.from_arrays(pa.array([0, len(turns)], pa.int32()), pa.StructArray.from_arrays(columns, TURN))
        empty = {name: values.take(pa.array([None], pa.int32())) for name, values in _columns([], REPORT).items()}
        return pa.RecordBatch.from_pydict({
            "conv_id": turns["conv_id"].combine_chunks()[:1], "part": pa.array([part], pa.int32()),
            "number": pa.array([number], pa.int32()), **empty, "block": packed})

    def whole(turns: pa.Table, group: np.ndarray) -> pa.RecordBatch:
        kind, start, rows = _repeats(turns, group), _starts(group), []
        levels = halves(TURN_COST[kind], TURN_ORDER[kind], group)
        end, _ = cheapest_ends(levels)
        for piece, last in zip(_pieces(turns, kind, group, *crossings(levels, np.zeros_like(end), end)), end.tolist()):
            one = Conversation()
            one.add(*piece)
            rows.append(one.report(last))
        none = pa.nulls(len(start), pa.int32())
        return pa.RecordBatch.from_pydict({
            "conv_id": turns["conv_id"].combine_chunks().take(pa.array(start)), "part": none, "number": none,
            **_columns(rows, REPORT), "block": block(turns[:1])["block"].take(none)})

    for batch in batches:
        turns = pa.Table.from_batches([batch])
        turns = pa.concat_tables([held, turns]).combine_chunks() if held else turns
        group = turns["conv_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
        start = _starts(group)
        # The first conversation may have begun in the partition, or block, before.
        skip = int(start[1]) if opened and len(start) > 1 else 0
        if skip:
            yield block(turns[:skip])
            number, opened = number + 1, False
        last = int(start[-1]) if len(start) else 0
        if last > skip:
            yield whole(turns[skip:last], group[skip:last])
        held = turns[last:]
        if len(held) >= block_turns or held["text"].nbytes >= BLOCK_BYTES:
            yield block(held)
            number, held, opened = number + 1, None, True
    if held:
        yield block(held)


def _block_turns(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table, np.ndarray]]:
    """Turns and kinds of each block, with repeats of turns of earlier blocks marked too."""
    for i in range(len(batch)):
        turns = pa.Table.from_struct_array(batch["block"][i].values)
        kind = turns["kind"].to_numpy().astype(np.int64)
        late = np.array(batch["late"][i].as_py() or [], np.int64)
        kind[late] = DUPLICATE * 4 + kind[late] % 4
        yield i, turns, kind


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs and order of audits between any two states around a block."""
    for batch in batches:
        for i, _, kind in _block_turns(batch):
            cost, order, _, _ = halves(TURN_COST[kind], TURN_ORDER[kind], np.zeros_like(kind))[-1]
            one = batch.slice(i, 1)
            yield pa.RecordBatch.from_pydict({"conv_id": one["conv_id"], "part": one["part"], "number": one["number"],
                                              "cost": [cost.ravel().tolist()], "order": [order.ravel().tolist()]})


def _cross_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """States before and after each block of a conversation; ``last`` ends it."""
    blocks = blocks.sort_values(["part", "number"])
    square = lambda name: np.array(blocks[name].tolist(), np.int64).reshape(-1, 4, 4)
    levels = halves(square("cost"), square("order"), np.zeros(len(blocks), np.int64))
    end, _ = cheapest_ends(levels)
    before, after = crossings(levels, np.zeros_like(end), end)
    return blocks[["part", "number"]].assign(before=before, after=after)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The piece of each block, between the states in which it is crossed."""
    for batch in batches:
        for i, turns, kind in _block_turns(batch):
            group, one = np.zeros_like(kind), batch.slice(i, 1)
            states = [one[name].to_numpy() for name in ("before", "after")]
            levels = halves(TURN_COST[kind], TURN_ORDER[kind], group)
            rows = _pieces(turns, kind, group, *crossings(levels, *states))
            yield pa.RecordBatch.from_pydict({name: one[name] for name in ("conv_id", "part", "number", "after")}
                                             | _columns(rows, PIECE))


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sorted pieces, holding no more than one of them and the audit of its conversation."""
    name, one, end = None, None, EMPTY

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": name} | _columns([one.report(end)], REPORT))

    for batch in batches:
        columns = [batch[field.split(" ")[0]] for field in PIECE.split(", ")]
        for i in range(len(batch)):
            if one is None or batch["conv_id"][i].as_py() != name[0].as_py():
                if one is not None:
                    yield done()
                name, one = batch["conv_id"].slice(i, 1), Conversation()
            one.add(*[column[i].as_py() for column in columns])
            end = batch["after"][i].as_py()
    if one is not None:
        yield done()


def repair_conversations(turns: DataFrame, block_turns: int = 4096) -> DataFrame:
    """Repair conversations of ``(conv_id, turn, role, text)`` and report on each.

    Turns are taken in order of ``turn``, NULL first, and those that share a
    number in order of role and text.  Per ``conv_id``, NULL being one too:

    * ``gaps``: numbers missing between the least and the greatest ``turn``;
    * ``blank``, ``duplicate``, ``truncated``: turns without a word, with role
      and text of an earlier turn, and without a full stop, ``!`` or ``?`` at
      their end; a turn counts once, for the first of these;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost`` and ``audit``: the cheapest edits, a letter for each: K keep,
      R give another role, D delete, I insert; of equally cheap ones the first
      in the alphabet;
    * ``repaired_sha256``: digest of the repaired turns, ``role:text`` by line.

    A NULL role or text counts as one space.  Other columns are ignored, and
    an empty table gives an empty result.  A conversation with ``block_turns``
    turns or more is solved in blocks of about that size.  A digest is made in one pass over a
    conversation, so one task reads all that is left of it, piece by piece.
    """
    spark = turns.sparkSession
    key = turns.schema["conv_id"].dataType.simpleString()
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    letter = F.coalesce(*[F.when(role.startswith(c), i) for i, c in enumerate("sua")], F.lit(3))
    end = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = F.when(end == "", BLANK).when(end.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
                        (fault * 4 + letter).alias("kind"), F.xxhash64(role, text).alias("h1"),
                        F.xxhash64(text, role).alias("h2"))
    order = ["conv_id", "turn", "role", F.substring("text", 1, 32), "h1"]
    folder = work_folder(spark, "conversations")
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        partial(_pack, block_turns=block_turns), f"conv_id {key}, part int, number int, {REPORT}, block array<{TURN_TYPE}>").write.parquet(folder)
    packed = spark.read.parquet(folder)
    blocks = packed.filter("block IS NOT NULL").select("conv_id", "part", "number", "block")

    # A turn may repeat one of an earlier block.
    sound = blocks.select("conv_id", F.struct("part", "number").alias("at"), F.posexplode("block").alias("i", "turn")).filter(
        F.col("turn.kind") < DUPLICATE * 4).select("conv_id", "at", "i", "turn.h1", "turn.h2")
    firsts = sound.groupBy("conv_id", "h1", "h2").agg(F.min("at").alias("first")).withColumnRenamed("conv_id", "id")
    late = sound.join(firsts, ["h1", "h2"]).filter(
        F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("at") != F.col("first"))).groupBy("at").agg(
        F.collect_list("i").alias("late")).select("at.part", "at.number", "late")
    blocks = blocks.join(late, ["part", "number"], "left")

    states = blocks.mapInArrow(
        _summarize, f"conv_id {key}, part int, number int, cost array<bigint>, order array<bigint>").groupBy(
        "conv_id").applyInPandas(_cross_blocks, "part int, number int, before bigint, after bigint")
    pieces = blocks.join(states, ["part", "number"]).mapInArrow(
        _solve, f"conv_id {key}, part int, number int, after bigint, {PIECE}")
    reports = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number").mapInArrow(
        _combine, f"conv_id {key}, {REPORT}")
    return packed.filter("block IS NULL").drop("part", "number", "block").unionByName(reports)
