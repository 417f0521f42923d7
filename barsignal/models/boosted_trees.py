"""Gradient-boosted trees for several classes, learnt over a distributed table.

Inputs are replaced by the number of a bin once. Each round then grows one regression tree a class on the
multinomial deviance, all classes together, so a level takes one pass over the table: its partitions sum the
gradients of each node's bins, from which the best thresholds follow. The sums of many partitions are joined by
class in tasks, and only thresholds reach the driver. Gradients are rounded to ``1 / STEPS``, so their sums are
exact and the trees do not depend on how rows are stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsignal.models.descent import row_blocks
from barsignal.models.extra_trees import Trees
from barsignal.session import checkpoint_dir

#: Rows that are handled at once, and the fewest and most rows of a partition: starting a task takes as long as
#: summing over 20,000 rows.
BLOCK_ROWS, FEWEST_ROWS, MOST_ROWS = 1 << 14, 20_000, 1_000_000
#: Gradients are multiples of ``1 / STEPS``. ``ROW`` exceeds the second derivatives of a block's rows together, so
#: that one sum holds these and the number of rows.
STEPS, ROW = 1 << 20, 1 << 14
#: Added to the second derivatives of a node, which keeps the values of small leaves in bounds.
DAMPING = 1.0
#: Rounds after which the rows' scores are written out, so that a lost partition is not made from the start.
ROUNDS_KEPT = 25
#: With at most so many partitions, their sums are joined at once, which saves half of the time of a short pass.
FEW_PARTITIONS = 8


@dataclass
class Boosted:
    """Each class's first score, and the trees of every round with the values of their nodes."""

    start: np.ndarray
    rounds: list[tuple[Trees, np.ndarray]]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = np.tile(self.start, (len(x), 1))
        for trees, value in self.rounds:
            scores += value[trees.nodes_of(x)].T
        return _softmax(scores)


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(1, keepdims=True))
    return shares / shares.sum(1, keepdims=True)


def _cells(x: np.ndarray) -> np.ndarray:
    """Whole numbers in the order of ``x``, equal where values agree in their first 14 binary digits."""
    bits = x.astype(np.float32).view(np.int32)
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits) >> 10


def _ends(cells: np.ndarray) -> np.ndarray:
    """The largest value of each cell."""
    bits = (cells << 10) | 0x3FF
    return np.where(bits < 0, bits ^ 0x7FFFFFFF, bits).astype(np.int32).view(np.float32).astype(float)


def _merged(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    cells, at = np.unique(np.concatenate([a[0], b[0]]), return_inverse=True)
    return cells, np.bincount(at, np.concatenate([a[1], b[1]])).astype(np.int64)


def _borders(rows: RDD, bins: int) -> list[np.ndarray]:
    """Ascending thresholds of each input that part its values into at most ``bins`` groups of similar size."""

    def counted(blocks: Iterator[tuple]) -> Iterator[tuple]:
        found = {}
        for x, _ in blocks:
            for i, column in enumerate(x.T):
                new = np.unique(_cells(column), return_counts=True)
                found[i] = _merged(found[i], new) if i in found else new
        yield from found.items()

    def chosen(counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        cells, up_to = counts[0], counts[1].cumsum()
        if len(cells) > bins:
            cells = cells[np.unique(np.searchsorted(up_to[:-1], up_to[-1] * np.arange(1, bins) / bins))]
            return _ends(cells[cells < counts[0][-1]])
        return _ends(cells[:-1])

    return [borders for _, borders in sorted(rows.mapPartitions(counted).reduceByKey(_merged).mapValues(chosen).collect())]


def _sums(binned: np.ndarray, firsts: np.ndarray, label: np.ndarray, scores: np.ndarray, trees: Trees,
          slots: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Gradients, second derivatives and rows of a block in every bin (last axis) of each class's active nodes."""
    width, inputs = firsts[-1], binned.shape[1]
    shares, cells = _softmax(scores), binned + firsts[:-1]
    for k, nodes in enumerate(trees.nodes_of(binned)):
        slot = slots[nodes]
        at = np.flatnonzero(slot >= 0)
        if not len(at):
            continue
        share = shares[at, k]
        first = np.rint(((label[at] == k) - share) * STEPS) / STEPS
        second = np.rint(share * (1 - share) * STEPS) / STEPS + ROW
        cell = (cells[at] + slot[at, None] * width).ravel()
        gradient, both = (np.bincount(cell, np.repeat(of_row, inputs), sizes[k] * width) for of_row in (first, second))
        count = np.floor(both / ROW)
        yield k, np.stack([gradient, both - count * ROW, count]).reshape(3, sizes[k], width)


def _best(sums: np.ndarray, firsts: np.ndarray, leaf_rows: int) -> list[tuple]:
    """For each node: its sums, and the input, bin, and sums left of the threshold that lowers the deviance most."""
    before = np.concatenate([np.zeros((*sums.shape[:2], 1)), sums.cumsum(2)], axis=2)
    whole = before[:, :, firsts[1]]
    of_cell = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    left = before[:, :, 1:] - before[:, :, firsts[of_cell]]
    right = whole[:, :, None] - left
    gain = sum(side[0] ** 2 / (side[1] + DAMPING) for side in (left, right)) - (whole[0] ** 2 / (whole[1] + DAMPING))[:, None]
    gain = np.where(np.minimum(left[2], right[2]) >= leaf_rows, gain, 0)
    best = gain.argmax(1)
    return [
        (whole[:, node], int(of_cell[cell]), int(cell - firsts[of_cell[cell]]), left[:, node, cell]) if gain[node, cell] > 1e-9
        else (whole[:, node], -1, 0, whole[:, node])
        for node, cell in enumerate(best)
    ]


def _joined(parts: RDD, best: Callable) -> list[tuple[int, list[tuple]]]:
    """The ``best`` thresholds of each class from the sums of all partitions."""
    if parts.getNumPartitions() > FEW_PARTITIONS:
        return sorted(parts.reduceByKey(np.add).mapValues(best).collect(), key=lambda found: found[0])
    total = {}
    for k, sums in parts.collect():
        total[k] = total[k] + sums if k in total else sums
    return [(k, best(total[k])) for k in sorted(total)]


def _round(rows: RDD, firsts: np.ndarray, classes: int, depth: int, leaf_rows: int) -> tuple[Trees, np.ndarray]:
    """One tree for each class, with bins as thresholds, and the value of every node."""
    feature, threshold, left, value = [-1] * classes, [0] * classes, [0] * classes, [0.0] * classes
    active = [[k] for k in range(classes)]
    trees = lambda: Trees(classes, np.array(feature), np.array(threshold), np.array(left), np.empty(0))
    for _ in range(depth):
        slots, sizes = np.full(len(feature), -1), np.array([len(nodes) for nodes in active])
        for nodes in active:
            slots[nodes] = np.arange(len(nodes))
        grown = trees()

        def gathered(blocks: Iterator[tuple]) -> Iterator[tuple]:
            found = {}
            for block in blocks:
                for k, sums in _sums(block[0], firsts, *block[1:], grown, slots, sizes):
                    found[k] = found[k] + sums if k in found else sums
            yield from found.items()

        active, previous = [[] for _ in range(classes)], active
        for k, splits in _joined(rows.mapPartitions(gathered), lambda sums: _best(sums, firsts, leaf_rows)):
            for node, (whole, tried, cell, below) in zip(previous[k], splits):
                value[node] = whole[0] / (whole[1] + DAMPING)
                if tried >= 0:
                    feature[node], threshold[node], left[node] = tried, cell, len(feature)
                    for side in (below, whole - below):
                        active[k].append(len(feature))
                        feature.append(-1), threshold.append(0), left.append(0)
                        value.append(side[0] / (side[1] + DAMPING))
        if not any(active):
            break
    return trees(), np.array(value)


def fit_boosted(train: DataFrame, classes: int, rounds: int, rate: float, depth: int, bins: int, leaf_rows: int = 1) -> Boosted:
    """Boosted trees fitted to ``train`` (``features`` vector, ``label_idx``), with at most 256 ``bins`` an input."""
    spark = train.sparkSession
    checkpoint_dir(spark)
    totals = np.zeros(classes)
    for row in train.groupBy(F.col("label_idx").cast("int").alias("label")).count().collect():
        totals[row["label"]] = row["count"]
    with np.errstate(divide="ignore"):
        start = np.log(totals / totals.sum())

    rows = int(totals.sum())
    parts = min(-(-rows // FEWEST_ROWS), max(spark.sparkContext.defaultParallelism, rows // MOST_ROWS))
    raw = row_blocks(train.coalesce(parts), block_rows=BLOCK_ROWS)
    borders = _borders(raw, bins)
    firsts = np.concatenate([[0], np.cumsum([len(of_input) + 1 for of_input in borders])])

    def binned(block: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, label = block
        found = np.stack([np.searchsorted(of_input, column) for of_input, column in zip(borders, x.T)], 1)
        return found.astype(np.uint8), label, np.tile(start, (len(x), 1))

    rows, before, out = raw.map(binned).persist(StorageLevel.MEMORY_AND_DISK), None, []
    for number in range(1, rounds + 1):
        trees, value = _round(rows, firsts, classes, depth, leaf_rows)
        value *= rate
        real = [borders[i][cell] if i >= 0 else 0.0 for i, cell in zip(trees.feature, trees.threshold)]
        out.append((Trees(classes, trees.feature, np.array(real), trees.left, trees.counts), value))
        if before:
            before.unpersist()
        before, rows = rows, _rescored(rows, trees, value)
        if number % ROUNDS_KEPT == 0:
            rows.checkpoint()
    before.unpersist()
    return Boosted(start, out)


def _rescored(rows: RDD, trees: Trees, value: np.ndarray) -> RDD:
    """The rows with the values of one more round added to their scores."""
    return rows.map(lambda block: (*block[:2], block[2] + value[trees.nodes_of(block[0])].T)).persist(StorageLevel.MEMORY_AND_DISK)


def save_boosted(spark: SparkSession, model: Boosted, path: str) -> None:
    """One record for each round."""
    rows = [(i, *(a.tolist() for a in (trees.feature, trees.threshold, trees.left, value, model.start)))
            for i, (trees, value) in enumerate(model.rounds)]
    schema = "round int, feature array<int>, threshold array<double>, left array<int>, value array<double>, start array<double>"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)


def load_boosted(spark: SparkSession, path: str) -> Boosted:
    rows = spark.read.parquet(path).orderBy("round").collect()
    start = np.array(rows[0]["start"])
    return Boosted(start, [
        (Trees(len(start), *(np.array(row[name]) for name in ("feature", "threshold", "left")), np.empty(0)), np.array(row["value"]))
        for row in rows
    ])
