"""Least values of functions that are sums over a distributed table, by limited-memory BFGS.

Every trial takes one short pass: partitions sum the function and its slope over their rows, and only these sums
reach the driver. Several functions are followed side by side with the same passes. The sums of each block of rows
are rounded to ``1 / STEPS``, so the whole sums do not depend on where blocks lie or the order in which they are joined.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 24
#: Rows that are handled at once, and the fewest and most rows of a task: starting one takes as long as summing over 20,000.
BLOCK_ROWS, FEWEST_ROWS, MOST_ROWS = 1 << 12, 20_000, 1_000_000
#: Latest steps from which the curvature is estimated, and trials for the length of one step.
REMEMBERED, TRIALS = 10, 20


def row_blocks(train: DataFrame, features: str = "features", block_rows: int = BLOCK_ROWS) -> RDD:
    """The rows of ``train`` as pairs of arrays, inputs (one row each) and ``label_idx``, of up to ``block_rows`` rows."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), block_rows):
                x, label = batch.slice(first, block_rows).columns
                x = x.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"x": [x.tobytes()], "label": [label.to_numpy().astype(np.int8).tobytes()]})

    def unpacked(row: tuple) -> tuple[np.ndarray, np.ndarray]:
        label = np.frombuffer(row[1], np.int8)
        return np.frombuffer(row[0]).reshape(len(label), -1), label

    values = train.select(vector_to_array(features), F.col("label_idx").cast("int"))
    return values.mapInArrow(packed, "x binary, label binary").rdd.map(unpacked)


def kept_blocks(train: DataFrame, rows: int, features: str = "features") -> RDD:
    """The blocks of ``train``, which has so many ``rows``, kept for repeated passes in partitions that are worth a task."""
    parts = min(-(-rows // FEWEST_ROWS), max(train.sparkSession.sparkContext.defaultParallelism, rows // MOST_ROWS))
    return row_blocks(train, features).coalesce(parts).persist(StorageLevel.MEMORY_AND_DISK)


def summed(blocks: RDD, of_block: Callable, points: np.ndarray) -> np.ndarray:
    """The sum of ``of_block(points, inputs, labels)`` over all blocks."""

    def gathered(found: Iterator[tuple]) -> Iterator[np.ndarray]:
        yield sum(np.rint(of_block(points, *block) * STEPS) for block in found) / STEPS

    return blocks.mapPartitions(gathered).treeReduce(np.add)


def _direction(slope: np.ndarray, history: deque) -> np.ndarray:
    way, shares = -slope, []
    for moved, bent in reversed(history):
        shares.append(moved @ way / (moved @ bent))
        way = way - shares[-1] * bent
    if history:
        moved, bent = history[-1]
        way = way * (moved @ bent) / (bent @ bent)
    for moved, bent in history:
        way = way + (shares.pop() - bent @ way / (moved @ bent)) * moved
    return way


def _descent(point: np.ndarray, steps: int, tolerance: float) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Yields the points to try, is sent the value and slope at each, and returns the lowest point."""
    value, slope = yield point
    history, values = deque(maxlen=REMEMBERED), deque([value], maxlen=REMEMBERED + 1)
    for _ in range(steps):
        way = _direction(slope, history)
        fall = way @ slope
        if not fall < 0:
            break
        step, low, high = 1.0 if history else min(1.0, 1 / np.linalg.norm(slope)), 0.0, np.inf
        for _ in range(TRIALS):
            tried = point + step * way
            found, bent = yield tried
            if not found <= value + 1e-4 * step * fall:
                high = step
            elif bent @ way < 0.9 * fall:
                low = step
            else:
                break
            step = (low + high) / 2 if high < np.inf else 2 * step
        if not found < value:
            break
        if (tried - point) @ (bent - slope) > 0:
            history.append((tried - point, bent - slope))
        point, value, slope = tried, found, bent
        values.append(value)
        if len(values) > REMEMBERED and values[0] - value <= tolerance * REMEMBERED * abs(value):
            break
    return point


def lowest(of: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int, tolerance: float = 1e-6) -> np.ndarray:
    """The lowest point found for each of several functions within ``steps`` steps from its row of ``start``.

    ``of`` takes one point a function and returns, in the same rows, each function's value followed by its slope."""
    going = {k: _descent(point, steps, tolerance) for k, point in enumerate(start)}
    points = np.stack([next(way) for way in going.values()])
    while going:
        found = of(points)
        for k, way in list(going.items()):
            try:
                points[k] = way.send((found[k, 0], found[k, 1:]))
            except StopIteration as end:
                points[k] = end.value
                del going[k]
    return points
