"""Extremely randomised trees and random forests, learnt level by level over a distributed table.

Every node tries thresholds for a few inputs that vary in it and keeps the one that separates the classes
best. Extremely randomised trees draw one threshold an input, uniform between the smallest and largest value
of the node's rows. Random forests try many, spread over the node's rows by the quantiles of the table, and
every tree learns from rows drawn with replacement. While nodes are large, a
level takes two passes over the table: one for the nodes' value ranges, one for the class counts left of
the thresholds. Rows find their node by walking down the trees, so nothing is kept between passes. Once a
node has few rows, they meet in one task, which grows the rest of its branch in the same way. Only sums
and finished branches reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

#: Trees that grow together; their rows' nodes are held in memory for one batch at a time.
GROUP_TREES = 25
#: Rows of a node that are brought together in one task.
BRANCH_ROWS = 10_000
#: Nodes whose sums travel in one record.
CHUNK_NODES = 4096
#: Thresholds that a random forest tries for an input of a node, and quantiles of the table to choose them from.
CUTS = 32
QUANTILES = 255
#: Chances that a row is drawn at most 0, 1, 2, ... times when as many rows are drawn as there are.
DRAWN = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


@dataclass
class Trees:
    """Nodes of a group of trees. The first ``roots`` nodes are roots; a node's right child follows its left."""

    roots: int
    feature: np.ndarray  # -1 at a leaf
    threshold: np.ndarray
    left: np.ndarray
    counts: np.ndarray  # training rows of each class

    def nodes_of(self, x: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """The lowest node of every tree (first axis) that each row of ``x`` reaches, moving on from nodes ``at``."""
        at = np.repeat(np.arange(self.roots), len(x)) if at is None else at
        row = np.tile(np.arange(len(x)), self.roots)
        walking = np.flatnonzero(self.feature[at] >= 0)
        while len(walking):
            node = at[walking]
            right = x[row[walking], self.feature[node]] > self.threshold[node]
            at[walking] = self.left[node] + right
            walking = walking[self.feature[at[walking]] >= 0]
        return at.reshape(self.roots, len(x))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if len(batch):
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            yield x, batch.column(1).to_numpy().astype(np.int64), batch.column(2).to_numpy()


def times_drawn(row: np.ndarray, trees: int, seed: list[int]) -> np.ndarray:
    """How often each tree (first axis) draws each row: a fixed random number of the seed, tree and row."""
    tree = np.random.default_rng(seed).integers(0, 2**63, trees).astype(np.uint64)
    mixed = row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + tree[:, None]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (mixed >> np.uint64(11)) / 2.0**53, side="right")


def _gather(trees: Trees, slot_of: np.ndarray, add: Callable, found: np.ndarray, x: np.ndarray, label: np.ndarray,
            times: np.ndarray | None = None, nodes: np.ndarray | None = None) -> None:
    slot = slot_of[trees.nodes_of(x, nodes)].ravel()
    at = np.flatnonzero(slot >= 0)
    if times is not None:
        at = np.repeat(at, times.ravel()[at])
    if len(at):
        add(found, slot[at], x, at % len(x), label)


def _slots(trees: Trees, active: np.ndarray) -> np.ndarray:
    slots = np.full(len(trees.feature), -1)
    slots[active] = np.arange(len(active))
    return slots


def _over_table(rows: DataFrame, draws: list[int] | None = None) -> Callable:
    """Sums for each active node over a distributed table, joined over its partitions by ``join``.

    With a seed in ``draws``, every tree draws its rows with replacement."""

    def sums(trees: Trees, active: np.ndarray, start: np.ndarray, add: Callable, join: np.ufunc) -> np.ndarray:
        shared = rows.sparkSession.sparkContext.broadcast((trees, _slots(trees, active)))
        shape, kind, fill = start.shape, start.dtype, start.flat[0]

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.full(shape, fill, kind)
            for x, label, row in _batches(batches):
                times = None if draws is None else times_drawn(row, shared.value[0].roots, draws)
                _gather(*shared.value, add, found, x, label, times)
            for chunk, first in enumerate(range(0, len(found), CHUNK_NODES)):
                yield pa.RecordBatch.from_pydict({"chunk": [chunk], "sums": [found[first : first + CHUNK_NODES].tobytes()]})

        def joined(parts: pa.Table) -> pa.Table:
            total = join.reduce([np.frombuffer(part.as_py(), kind) for part in parts.column("sums")])
            return pa.table({"chunk": parts.column("chunk")[:1], "sums": [total.tobytes()]})

        chunks = rows.mapInArrow(gather, "chunk long, sums binary").groupBy("chunk").applyInArrow(joined, "chunk long, sums binary").collect()
        shared.unpersist()
        return np.concatenate([np.frombuffer(c["sums"], kind) for c in sorted(chunks, key=lambda c: c["chunk"])]).reshape(shape)

    return sums


def _in_memory(x: np.ndarray, label: np.ndarray) -> Callable:
    """The same sums over rows at hand, for one tree; they remember their nodes."""
    nodes = np.zeros(len(x), np.int64)

    def sums(trees: Trees, active: np.ndarray, start: np.ndarray, add: Callable, join: np.ufunc) -> np.ndarray:
        _gather(trees, _slots(trees, active), add, start, x, label, nodes=nodes)
        return start

    return sums


def _add_ranges(found: np.ndarray, slot: np.ndarray, x: np.ndarray, row: np.ndarray, label: np.ndarray) -> None:
    order = np.argsort(slot, kind="stable")
    firsts = np.flatnonzero(np.diff(slot[order], prepend=-1))
    values, nodes = x[row[order]], slot[order][firsts]
    found[nodes, 0] = np.minimum(found[nodes, 0], np.minimum.reduceat(values, firsts))
    found[nodes, 1] = np.minimum(found[nodes, 1], np.minimum.reduceat(-values, firsts))


def _add_labels(found: np.ndarray, slot: np.ndarray, x: np.ndarray, row: np.ndarray, label: np.ndarray) -> None:
    found += np.bincount(slot * found.shape[1] + label[row], minlength=found.size).reshape(found.shape)


def _add_counts(inputs: np.ndarray, cuts: np.ndarray) -> Callable:
    """Rows of each class between the ascending ``cuts`` (last axis) of each input tried in a node."""

    def add(found: np.ndarray, slot: np.ndarray, x: np.ndarray, row: np.ndarray, label: np.ndarray) -> None:
        tried, steps, classes = found.shape[1:]
        value = x[row[:, None], inputs[slot]]
        above = sum((value > cuts[slot, :, i]).astype(np.int64) for i in range(steps - 1))
        cell = ((slot[:, None] * tried + np.arange(tried)) * steps + above) * classes + label[row][:, None]
        found += np.bincount(cell.ravel(), minlength=found.size).reshape(found.shape)

    return add


def _spread_cuts(inputs: np.ndarray, low: np.ndarray, high: np.ndarray, quantiles: np.ndarray) -> np.ndarray:
    """``CUTS`` ascending thresholds from ``low`` to below ``high``: quantiles of the table, or even steps where
    too few of these lie between."""
    cuts = low[..., None] + (high - low)[..., None] * (np.arange(CUTS) / CUTS)
    for i, of_input in enumerate(quantiles):
        at = np.nonzero(inputs == i)
        first, end = (np.searchsorted(of_input, bound[at]) for bound in (low, high))
        many = end - first >= CUTS
        at = tuple(axis[many] for axis in at)
        cuts[at] = of_input[first[many, None] + np.arange(CUTS) * (end - first)[many, None] // CUTS]
    return np.where(cuts < high[..., None], cuts, low[..., None])


def _find_cuts(inputs: np.ndarray, weights: np.ndarray, leaf_rows: int) -> Callable:
    """The best threshold of each input tried in a node, from all rows of the nodes at once."""

    def find(found: np.ndarray, slot: np.ndarray, x: np.ndarray, row: np.ndarray, label: np.ndarray) -> None:
        place = np.arange(len(slot))
        for tried in range(inputs.shape[1]):
            value = x[row, inputs[slot, tried]]
            order = np.lexsort((value, slot))
            node, value, own = slot[order], value[order], label[row[order]]
            first = np.searchsorted(node, np.arange(len(inputs)))
            last = np.append(first[1:], len(node)) - 1
            sums = np.zeros((len(node) + 1, len(weights)))
            sums[place + 1, own] = weights[own]
            sums = sums.cumsum(0)
            left, right = sums[1:] - sums[first[node]], sums[last[node] + 1] - sums[1:]
            purity = sum((side**2).sum(1) / np.maximum(side.sum(1), 1e-300) for side in (left, right))
            after = np.append(value[1:], value[-1:])
            fewest = np.minimum(place - first[node] + 1, last[node] - place)
            purity = np.where((value < after) & (fewest >= leaf_rows), purity, -np.inf)
            best = np.flatnonzero(purity == np.maximum.reduceat(purity, first)[node])[::-1]
            middle = value + (after - value) / 2
            found[node[best], tried] = np.where(middle < after, middle, value)[best]

    return find


@dataclass
class Rules:
    """How trees grow: weight of a row per class, inputs tried per node, least rows in a leaf, most levels, and
    the table's quantiles of each input where many thresholds are tried instead of one drawn at random."""

    weights: np.ndarray
    inputs: int
    tried: int
    leaf_rows: int = 1
    max_depth: int | None = None
    quantiles: np.ndarray | None = None


def _grow(sums: Callable, counts: np.ndarray, rules: Rules, seed: list[int], depth: int = 0, least_rows: int = 0) -> tuple[Trees, dict[int, int]]:
    """Grow a tree from each row of ``counts``, the class counts of its root.

    Nodes with at most ``least_rows`` rows are left as they are and returned with their depth; with 0, all rows
    are at hand. Draws
    depend on ``seed`` and the values alone, not on how the rows are stored.
    """
    rng = np.random.default_rng(seed)
    n = len(counts)
    grown = Trees(n, np.full(n, -1, np.int32), np.zeros(n), np.zeros(n, np.int32), counts)
    active, small = np.arange(n), {}
    while True:
        rows = grown.counts[active].sum(1)
        active = active[((grown.counts[active] > 0).sum(1) > 1) & (rows >= 2 * rules.leaf_rows)]
        if not len(active) or depth == rules.max_depth:
            return grown, small
        few = grown.counts[active].sum(1) <= least_rows
        small |= dict.fromkeys(active[few].tolist(), depth)
        active = active[~few]
        if not len(active):
            return grown, small
        ranges = sums(grown, active, np.full((len(active), 2, rules.inputs), np.inf), _add_ranges, np.minimum)
        low, high = ranges[:, 0], -ranges[:, 1]
        chance = np.where(low < high, rng.random(low.shape), np.inf)
        inputs = np.argsort(chance, axis=1)[:, : rules.tried]
        pick = lambda values: np.take_along_axis(values, inputs, 1)
        if rules.quantiles is None:
            cuts = pick(low) + rng.random(inputs.shape) * (pick(high) - pick(low))
            cuts = np.where(cuts < pick(high), cuts, pick(low))[..., None]
        elif not least_rows:
            cuts = sums(grown, active, np.zeros(inputs.shape), _find_cuts(inputs, rules.weights, rules.leaf_rows), np.add)[..., None]
        else:
            cuts = _spread_cuts(inputs, pick(low), pick(high), rules.quantiles)
        between = np.zeros((*inputs.shape, cuts.shape[2] + 1, counts.shape[1]), np.int64)
        left = sums(grown, active, between, _add_counts(inputs, cuts), np.add).cumsum(2)[:, :, :-1]
        right = grown.counts[active][:, None, None] - left
        # The Gini impurity is least where the squared class weights on both sides are largest.
        weighted = [side * rules.weights for side in (left, right)]
        purity = sum((side**2).sum(3) / np.maximum(side.sum(3), 1e-300) for side in weighted)
        allowed = np.isfinite(pick(chance))[..., None] & (np.minimum(left.sum(3), right.sum(3)) >= rules.leaf_rows)
        best = np.where(allowed, purity, -np.inf).reshape(len(active), -1).argmax(1)
        split = np.flatnonzero(allowed.any((1, 2)))
        best, nodes, first = np.unravel_index(best[split], cuts.shape[1:]), active[split], len(grown.feature)
        children = np.stack([left[split, *best], right[split, *best]], 1).reshape(-1, counts.shape[1])
        _split(grown, nodes, inputs[split, best[0]], cuts[split, *best], first + 2 * np.arange(len(nodes)))
        grown = _with_nodes(grown, np.full(len(children), -1), np.zeros(len(children)), np.zeros(len(children)), children)
        active, depth = np.arange(first, len(grown.feature)), depth + 1


def _split(trees: Trees, nodes: np.ndarray, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray) -> None:
    trees.feature[nodes], trees.threshold[nodes], trees.left[nodes] = feature, threshold, left


def _with_nodes(trees: Trees, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, counts: np.ndarray) -> Trees:
    return Trees(trees.roots, np.append(trees.feature, feature.astype(np.int32)), np.append(trees.threshold, threshold),
                 np.append(trees.left, left.astype(np.int32)), np.concatenate([trees.counts, counts]))


def _branches(rows: DataFrame, trees: Trees, small: dict[int, int], rules: Rules, seed: list[int],
              draws: list[int] | None = None) -> Trees:
    """Finish the branches below the ``small`` nodes, each in a task of its own."""
    if not small:
        return trees
    shared = rows.sparkSession.sparkContext.broadcast((trees, _slots(trees, np.array(list(small)))))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, slots = shared.value
        for x, label, row in _batches(batches):
            times = None if draws is None else times_drawn(row, grown.roots, draws)
            for tree, nodes in enumerate(grown.nodes_of(x)):
                at = np.flatnonzero(slots[nodes] >= 0)
                if times is not None:
                    at = np.repeat(at, times[tree, at])
                values = pa.array([row.tobytes() for row in x[at]], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(nodes[at]), values, pa.array(label[at])], ["node", "x", "label"])

    def finished(part: pa.Table) -> pa.Table:
        node = part.column("node")[0].as_py()
        x = np.frombuffer(b"".join(part.column("x").to_pylist())).reshape(len(part), -1)
        label = part.column("label").to_numpy()
        counts = np.bincount(label, minlength=len(rules.weights))[None]
        branch, _ = _grow(_in_memory(x, label), counts, rules, [*seed, node], small[node])
        arrays = (branch.feature, branch.threshold, branch.left, branch.counts)
        return pa.table({"node": [node], **{name: [a.tobytes()] for name, a in zip(ARRAYS, arrays)}})

    schema = "node long, " + ", ".join(f"{name} binary" for name in ARRAYS)
    found = rows.mapInArrow(dealt, "node long, x binary, label long").groupBy("node").applyInArrow(finished, schema).collect()
    shared.unpersist()
    parts = [(trees.feature, trees.threshold, trees.left, trees.counts)]
    size = len(trees.feature)
    for row in sorted(found, key=lambda row: row["node"]):
        feature, threshold, left, counts = _arrays(row, len(rules.weights))
        # The branch's root takes the node's place, so its other nodes move by one less.
        left = np.where(feature >= 0, left + size - 1, 0)
        _split(trees, row["node"], feature[0], threshold[0], left[0])
        parts.append((feature[1:], threshold[1:], left[1:], counts[1:]))
        size += len(feature) - 1
    feature, threshold, left, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    return Trees(trees.roots, feature, threshold, left.astype(np.int32), counts)


ARRAYS = ("feature", "threshold", "left", "counts")
SAVED_NODES = 50_000
SAVED = "part int, first int, roots int, " + ", ".join(f"{name} binary" for name in (*ARRAYS, "weights"))


def _arrays(row: Row, classes: int) -> tuple[np.ndarray, ...]:
    kinds = (np.int32, np.float64, np.int32, np.int64)
    feature, threshold, left, counts = (np.frombuffer(row[name], kind) for name, kind in zip(ARRAYS, kinds))
    return feature, threshold, left, counts.reshape(-1, classes)


def fit_groups(train: DataFrame, classes: int, trees: int, seed: int, leaf_rows: int = 1, max_depth: int | None = None,
               parallel: int = 4, forest: bool = False) -> tuple[list[Trees], np.ndarray]:
    """Groups of trees fitted to ``train`` (``features`` vector, ``label_idx``), and the weight of a row of
    each class, which balances them. A random ``forest`` draws its rows by their place in ``train``."""
    rows = train.select(vector_to_array("features").alias("x"), F.col("label_idx").cast("int").alias("label"),
                        F.monotonically_increasing_id().alias("row")).persist()
    totals = np.zeros(classes, np.int64)
    for row in rows.groupBy("label").count().collect():
        totals[row["label"]] = row["count"]
    weights = totals.sum() / np.maximum((totals > 0).sum() * totals, 1)
    inputs = len(rows.first()["x"])
    rules = Rules(weights, inputs, max(1, int(np.sqrt(inputs))), leaf_rows, max_depth)
    if forest:
        shares = F.array(*(F.lit(i / (QUANTILES + 1)) for i in range(1, QUANTILES + 1)))
        found = rows.select(*(F.percentile_approx(F.col("x")[i], shares).alias(str(i)) for i in range(inputs))).first()
        rules.quantiles = np.array(list(found))

    def fit(group: int, size: int) -> Trees:
        draws = [seed, group] if forest else None
        sums, roots = _over_table(rows, draws), np.tile(totals, (size, 1))
        if forest:
            stumps = Trees(size, np.full(size, -1, np.int32), np.zeros(size), np.zeros(size, np.int32), roots)
            roots = sums(stumps, np.arange(size), np.zeros_like(roots), _add_labels, np.add)
        grown, small = _grow(sums, roots, rules, [seed, group], least_rows=BRANCH_ROWS)
        return _branches(rows, grown, small, rules, [seed, group], draws)

    sizes = [min(GROUP_TREES, trees - first) for first in range(0, trees, GROUP_TREES)]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        groups = list(pool.map(fit, range(len(sizes)), sizes))
    rows.unpersist()
    return groups, weights


def class_shares(groups: list[Trees], weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Mean over all trees of the weighted class shares in the leaf that each row reaches."""
    out = np.zeros((len(x), len(weights)))
    for trees in groups:
        for nodes in trees.nodes_of(x):
            found = trees.counts[nodes] * weights
            out += found / found.sum(1, keepdims=True)
    return out / sum(trees.roots for trees in groups)


def save_groups(spark: SparkSession, groups: list[Trees], weights: np.ndarray, path: str) -> None:
    """Records of up to ``SAVED_NODES`` nodes, one group after the other: a whole forest needs too much heap at once."""
    for i, g in enumerate(groups):
        rows = [
            (i, first, g.roots, *(a[first : first + SAVED_NODES].tobytes() for a in (g.feature, g.threshold, g.left, g.counts)), weights.tobytes())
            for first in range(0, len(g.feature), SAVED_NODES)
        ]
        spark.createDataFrame(rows, SAVED).write.mode("append" if i else "overwrite").parquet(path)


def load_groups(spark: SparkSession, path: str) -> tuple[list[Trees], np.ndarray]:
    # Groups saved in one record each have no column ``first``, which is then null.
    rows = list(spark.read.schema(SAVED).parquet(path).orderBy("part", "first").toLocalIterator())
    weights = np.frombuffer(rows[0]["weights"])
    groups = [list(of_group) for _, of_group in groupby(rows, key=lambda row: row["part"])]
    return [Trees(g[0]["roots"], *map(np.concatenate, zip(*(_arrays(row, len(weights)) for row in g)))) for g in groups], weights
