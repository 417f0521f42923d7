"""The tree of shared conversation beginnings, for saving work on tokens that conversations share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignal.session import stored

MARK = 16  # bytes that stand for a turn
BLOCK_ROWS, BLOCK_TURNS = 1 << 14, 1 << 18

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
WORD = r"[^\x20\x09-\x0D]+"
NODES = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, node binary, parent binary, first_end long, ends string"
)
KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id`` and
    ``turns``, an array that has a checksum of role and text (``mark``) and the word count (``words``)
    of each turn.

    Turns go by ``turn``, null first; ties go by role and then by the checksum. A null role or text
    counts as empty. The texts themselves are not shuffled.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    mark = F.md5(F.concat_ws(":", F.length(role), role, text))
    marked = turns.select("conv_id", F.struct("turn", role.alias("role"), mark.alias("mark"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    ordered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["mark"].alias("mark"), t["words"].alias("words"))).alias("turns"))


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // MARK
    if a[:MARK] != b[:MARK]:
        return 0
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // MARK


class RangeMinimum:
    """Minima of all runs of 1, 2, 4 ... values, from which any run's minimum follows at once."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (step := 1 << (len(self.levels) - 1)):
            self.levels.append(np.minimum(self.levels[-1][:-step], self.levels[-1][step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), np.int64)
        for k, minima in enumerate(self.levels):
            at = level == k
            out[at] = np.minimum(minima[first[at]], minima[last[at] + 1 - (1 << k)])
        return out

    def reach(self, start: np.ndarray, depth: np.ndarray, way: int) -> np.ndarray:
        """How far each start gets to the right (``way`` 1) or left (-1) over values of at least its
        ``depth``, by a binary search of its own; values lie between neighbouring positions."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            minima, step = self.levels[k], 1 << k
            run = at if way > 0 else at - step
            inside = (run >= 0) & (run < len(minima))
            inside[inside] = minima[run[inside]] >= depth[inside]
            at[inside] += way * step
        return at


def _names(key: bytes, depth: int) -> list[bytes]:
    """Names of the nodes for the first 0 to ``depth`` turns of a conversation."""
    digest, out = hashlib.md5(), []
    for start in range(0, depth * MARK + 1, MARK):
        out.append(digest.copy().digest())
        digest.update(key[start : start + MARK])
    return out


def _block(before: bytes | None, rows: list[tuple], after: bytes | None) -> pa.RecordBatch:
    """Nodes of a run of sorted conversations, or this run's part of those that go beyond it.

    ``before`` and ``after`` are the neighbouring conversations. Every count is a sum over the run, so
    the parts of a node add up to the whole.
    """
    ids, keys, words = zip(*rows)
    n = len(ids)
    ids, turns = np.array(ids, np.int64), np.array([len(key) // MARK for key in keys])
    shared = np.array([-1 if before is None else _shared(before, keys[0]), *map(_shared, keys[:-1], keys[1:]),
                       -1 if after is None else _shared(keys[-1], after)])
    between = RangeMinimum(shared[1:-1])

    # Each conversation proposes the beginnings that it does not share with the one before it; the
    # first one also those that it does share, for their part in this run.
    least = np.append(0, shared[1:-1] + 1)
    count = turns - least + 1
    offset = np.cumsum(count) - count
    row = np.repeat(np.arange(n), count)
    depth = np.arange(len(row)) - (offset - least)[row]
    begins = depth > shared[row]
    last = between.reach(row, depth, 1)

    # The parent is the proposal before, or else starts where a search to the left ends.
    parent = np.arange(len(row)) - 1
    branch = np.flatnonzero((depth == least[row]) & (row > 0))
    start = between.reach(row[branch], depth[branch] - 1, -1)
    parent[branch] = offset[start] + depth[branch] - 1 - least[start]
    children = np.bincount(parent[begins & (depth > 0)], minlength=len(row))

    running = np.append(0, np.cumsum(np.concatenate([np.asarray(w, np.int64) for w in words])))
    first_turn = np.cumsum(turns) - turns
    upto = lambda i, d: running[first_turn[i] + np.maximum(d, 0)] - running[first_turn[i]]
    everyone = np.arange(n)
    total = upto(everyone, turns)
    sums = lambda x: np.append(0, np.cumsum(x))
    within = lambda x: sums(x)[last + 1] - sums(x)[row]
    members = last - row + 1
    # Words of all members from the node's turn on, less those that the distinct nodes have.
    distinct = within(total - upto(everyone, shared[:-1])) - np.where(begins, upto(row, depth - 1) - upto(row, shared[row]), 0)
    saved = within(total) - members * upto(row, depth - 1) - distinct
    leaves = within((shared[1:] < turns).astype(np.int64))
    smallest = RangeMinimum(ids).least(row, last)

    spread = ~begins | ((last == n - 1) & (depth <= shared[-1]))
    spread_parent = spread[parent] & (depth > 0)
    names = np.full(len(row), None, object)
    if spread.any():
        head, tail = _names(keys[0], max(shared[0], 0)), _names(keys[-1], max(shared[-1], 0))
        for at in np.flatnonzero(spread):
            names[at] = tail[depth[at]] if begins[at] else head[depth[at]]
    ended = np.full(len(row), "", object)
    copies = np.append(np.flatnonzero(count > 0), n)
    for i, stop in zip(copies[:-1], copies[1:]):
        ended[offset[i] + count[i] - 1] = ",".join(map(str, ids[i:stop].tolist()))
    first_end = np.where(depth == turns[row], ids[row], -1)
    nothing = hashlib.sha256().hexdigest()
    digests = [None if s else hashlib.sha256(e.encode()).hexdigest() if e else nothing for s, e in zip(spread, ended)]
    columns = [
        depth, smallest, pa.array(smallest[parent], mask=spread_parent | (depth == 0)), members, children, leaves, saved,
        digests, names, np.where(spread_parent, names[parent], None), pa.array(first_end, mask=first_end < 0),
        np.where(spread, ended, None),
    ]
    fields = [field.split() for field in NODES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, KINDS[k]) for c, (_, k) in zip(columns, fields)], [name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted ranges of conversations (``part``, ``side``, ``key``, ``conv_id``, ``words``)."""
    for _, rows in groupby(_rows(batches), itemgetter(0)):
        before, block, turns = None, [], 0
        for _, side, key, conv_id, words in rows:
            if side < 0:
                before = key
                continue
            if block and (side > 0 or len(block) >= BLOCK_ROWS or turns >= BLOCK_TURNS):
                yield _block(before, block, key)
                before, block, turns = block[-1][1], [], 0
            if not side:
                block.append((conv_id, key, words))
                turns += len(words)
        if block:
            yield _block(before, block, None)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of nodes that go beyond one run. Their ids come in order, so the checksum needs
    only the ids of one part at a time."""

    def flush() -> pa.RecordBatch:
        arrays = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * len(kinds), kinds)]
        out.clear()
        return pa.RecordBatch.from_arrays(arrays, ["node", "parent", "depth", "conv_id", "ends_sha256", *COUNTS])

    out: list[tuple] = []
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * len(COUNTS)]
    for node, parts in groupby(_rows(batches), itemgetter(0)):
        digest, between, smallest, sums = hashlib.sha256(), "", None, np.zeros(len(COUNTS), np.int64)
        for _, parent, depth, conv_id, ends, *counts in parts:
            smallest = conv_id if smallest is None else min(smallest, conv_id)
            sums += counts
            if ends:
                digest.update((between + ends).encode())
                between = ","
        out.append((node, parent, depth, smallest, digest.hexdigest(), *sums.tolist()))
        if len(out) >= 2000:
            yield flush()
    yield flush()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All distinct beginnings of ``conversations`` (``conv_id`` and ``turns`` as from :func:`turn_lists`).

    One row per beginning, the empty one included: ``conv_id``, the smallest conversation that starts so;
    ``depth``, its turns; ``parent_conv_id`` of the beginning one turn shorter; ``n_convs`` that start
    so; ``n_children``, ways to go on; ``n_leaves``, beginnings under it that nobody goes on from;
    ``saved_tokens``, the words under it that need not be read again if every beginning is read once;
    ``ends_sha256`` of the comma-joined ids of conversations that end here, ascending.

    Conversations without turns belong to the root only. Repeated rows count each time. An empty
    table has no beginnings. Other columns are ignored.

    1. Conversations are sorted by their turns' checksums, and ties by id, over all tasks. Copies and
       common beginnings so lie side by side, cut into even ranges however many there are.
    2. Within a range, a table of range minima over the turns that neighbours share gives the first and
       last conversation of each beginning by binary search.
    3. Few beginnings go beyond a range; their parts are added up.
    """
    keyed = conversations.select(
        F.col("conv_id").cast("long"), F.unhex(F.array_join("turns.mark", "")).alias("key"), F.col("turns.words").alias("words")
    )
    ranges = stored(keyed.repartitionByRange("key", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    # One row per range: its neighbours' nearest conversations.
    along = Window.orderBy("part")
    ends = ranges.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    ends = ends.select("part", F.lag("last").over(along).alias("before"), F.lead("first").over(along).alias("after"))
    near = ends.select("part", F.inline(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("key")),
                                                F.struct(F.lit(1).alias("side"), F.col("after").alias("key")))))
    near = near.where("key is not null").select("part", "side", "key", F.lit(None).cast("long").alias("conv_id"), F.array().cast("array<int>").alias("words"))
    rows = ranges.select("part", F.lit(0).alias("side"), "key", "conv_id", "words").union(near)
    found = stored(rows.repartition("part").sortWithinPartitions("part", "side", "key", "conv_id").mapInArrow(_nodes, NODES), "beginnings")

    parts = found.where("node is not null").select("node", "parent", "depth", "conv_id", "ends", *COUNTS, "first_end")
    parts = parts.repartition("node").sortWithinPartitions("node", "first_end").drop("first_end")
    joined = stored(parts.mapInArrow(_joined, "node binary, parent binary, depth long, conv_id long, ends_sha256 string, "
                                     + ", ".join(f"{name} long" for name in COUNTS)), "wide-beginnings")
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    whole = found.where("node is null").select(*columns, "parent").union(
        joined.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns, "parent"))
    above = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    return whole.join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*columns)
