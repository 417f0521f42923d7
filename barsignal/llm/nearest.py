"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsignal.session import stored

#: Vectors of one cell, searched by one call.
CELL_ROWS = 2_000
#: Cells at the top of the tree; their centres are held by every task.
MOST_CENTRES = 1_000
LEAF_ROWS = 64


@dataclass
class Node:
    """Rows within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def leaves(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


def cover_tree(points: np.ndarray, rows: np.ndarray, centre: np.ndarray) -> Node:
    """Cover tree: a node's children cover its rows within half its radius, with centres further
    apart than that. Small nodes, and those that half the radius would scatter, are leaves."""
    distance = np.sqrt(((points[rows] - centre) ** 2).sum(1))
    node = Node(rows, centre, float(distance.max(initial=0)))
    if len(rows) <= LEAF_ROWS or node.radius == 0:
        return node
    rest, parts = rows, []
    while len(rest):
        if len(parts) > len(rows) // 16:
            return node
        close = ((points[rest] - points[rest[0]]) ** 2).sum(1) <= (node.radius / 2) ** 2
        parts.append((rest[close], points[rest[0]]))
        rest = rest[~close]
    if len(parts) > 1:
        node.children = [cover_tree(points, *part) for part in parts]
    return node


def _bound(a: Node, b: Node) -> float:
    """No inner product of a row of ``a`` and a row of ``b`` is larger."""
    sizes = np.sqrt((a.centre**2).sum()), np.sqrt((b.centre**2).sum())
    # Rounding errors grow with the terms, not with their sum, which may be small or negative.
    slack = 1e-11 * (sizes[0] + a.radius) * (sizes[1] + b.radius) + 1e-6
    return float(a.centre @ b.centre + a.radius * sizes[1] + b.radius * sizes[0] + a.radius * b.radius + slack)


class Search:
    """Dual-tree search that keeps the ``k`` best rows of every query."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, worst: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.points, self.ids, self.k = queries, query_ids, points, ids, k
        self.floor = worst.copy()
        self.scores = [np.empty(0) for _ in query_ids]
        self.found = [np.empty(0, np.int64) for _ in query_ids]

    def visit(self, q: Node, d: Node) -> None:
        if _bound(q, d) < self.floor[q.rows].min():
            return
        if q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                self.visit(child, d)
        elif d.children:
            for child in sorted(d.children, key=lambda child: -_bound(q, child)):
                self.visit(q, child)
        else:
            products = self.queries[q.rows] @ self.points[d.rows].T
            for row, line in zip(q.rows, products):
                self.keep(row, line, self.ids[d.rows])

    def keep(self, row: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = (scores >= self.floor[row]) & (ids != self.query_ids[row])
        if good.any():
            scores, ids = np.append(self.scores[row], scores[good]), np.append(self.found[row], ids[good])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores[row], self.found[row] = scores[best], ids[best]
            if len(best) == self.k:
                self.floor[row] = max(self.floor[row], scores[best[-1]])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(x, np.float64) for x in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _fit(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, width - a.shape[1])))


def largest_inner_products(vectors: DataFrame, k: int) -> DataFrame:
    """For every row with ``is_query``, the ``k`` other rows with the largest inner products.

    ``vectors`` has ``vec_id``, ``vector`` (array of whole numbers as doubles) and ``is_query``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores are ranked by
    the smaller vec_id. Rows with a null id or vector, or with a null or non-finite component, take
    no part; shorter vectors count as filled up with zeros. Scores are exact below 2^53. A row with
    the query's own id is never its neighbour; repeated rows are searched for once and found each
    time.

    All vectors, queries included, are dealt to the nearest of a bounded number of centres: the top
    level of a cover tree. Queries first search their own cell, which gives each cell's queries a
    worst k-th score. They then go only to cells whose covering radius allows a better one, where a
    cover tree of the queries and one of the cell's vectors are searched together.
    """
    spark = vectors.sparkSession
    valid = vectors.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    count = valid.count()
    wanted = min(MOST_CENTRES, -(-count // CELL_ROWS))
    chosen = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).select("vector").collect()
    width = max((len(row.vector) for row in chosen), default=0)
    centres = np.array([[*row.vector, *[0.0] * (width - len(row.vector))] for row in chosen]).reshape(wanted, width)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [np.array(x, np.float64) for x in batch.column("vector").to_pylist()]
            points = _matrix(pa.chunked_array([pa.array([x.tobytes() for x in raw], pa.binary())]))
            both = max(width, points.shape[1])
            points, middle = _fit(points, both), _fit(centres, both)
            squares = (points**2).sum(1)[:, None] - 2 * points @ middle.T + (middle**2).sum(1)
            cell = squares.argmin(1)
            radius = np.sqrt(((points - middle[cell]) ** 2).sum(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([x.tobytes() for x in raw], pa.binary()), batch.column("is_query"), pa.array(cell, pa.int32()), pa.array(radius)],
                ["vec_id", "vector", "is_query", "cell", "radius"],
            )

    dealt = stored(
        valid.select(F.col("vec_id").cast("long"), "vector", F.coalesce("is_query", F.lit(False)).alias("is_query"))
        .mapInArrow(assign, "vec_id long, vector binary, is_query boolean, cell int, radius double"),
        "cells",
    )
    cells = dealt.groupBy("cell").agg(F.count("*").alias("rows"), F.max("radius").alias("radius")).collect()  # MOST_CENTRES rows
    # Cells with many rows, such as copies of one vector, are searched in parts.
    parts = {row.cell: -(-row.rows // CELL_ROWS) for row in cells}
    radius = {row.cell: row.radius for row in cells}
    split = spark.createDataFrame(list(parts.items()), "cell int, parts int")
    points = dealt.join(F.broadcast(split), "cell").select(
        F.col("cell").alias("target"), F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), "vec_id", "vector"
    )

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = _matrix(queries.column("query")), _matrix(rows.column("vector"))
        both = max(a.shape[1], b.shape[1])
        a, b = _fit(a, both), _fit(b, both)
        found = Search(a, queries.column("query_id").to_numpy(), queries.column("worst").to_numpy(), b, rows.column("vec_id").to_numpy(), k)
        if len(a) and len(b):
            found.visit(cover_tree(a, np.arange(len(a)), a.mean(0)), cover_tree(b, np.arange(len(b)), b.mean(0)))
        lengths = [len(x) for x in found.found]
        return pa.table({
            "query_id": np.repeat(found.query_ids, lengths),
            "vec_id": np.concatenate([np.empty(0, np.int64), *found.found]),
            "score": np.concatenate([np.empty(0), *found.scores]).astype(np.int64),
        })

    def searched(queries: DataFrame, asked: Counter[int]) -> DataFrame:
        """``queries``: query_id, query, worst, target. ``asked``: how many of them go to each cell."""
        # Each part of a cell meets its queries in blocks, so that neither side of a task grows with the table.
        sizes = [(cell, parts[cell], -(-count // CELL_ROWS)) for cell, count in asked.items()]
        plan = F.broadcast(spark.createDataFrame(sizes, "target int, parts int, blocks int"))
        numbers = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
        parted = queries.join(plan, "target").withColumn("block", F.pmod(F.xxhash64("query_id"), "blocks").cast("int"))
        parted = parted.withColumn("part", numbers("parts")).drop("parts", "blocks")
        met = points.join(plan, "target").withColumn("block", numbers("blocks")).drop("parts", "blocks")
        pairs = parted.groupBy("target", "part", "block").cogroup(met.groupBy("target", "part", "block"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        hits = pairs.applyInArrow(search, "query_id long, vec_id long, score long")
        return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    first = dealt.where("is_query").groupBy("vec_id").agg(F.min(F.struct("vector", "cell")).alias("row"))
    queries = first.select(F.col("vec_id").alias("query_id"), F.col("row.vector").alias("query"), F.col("row.cell").alias("from_cell"))
    asking = Counter({row.from_cell: row["count"] for row in queries.groupBy("from_cell").count().collect()})  # MOST_CENTRES rows
    home = stored(searched(queries.withColumn("worst", F.lit(float("-inf"))).withColumnRenamed("from_cell", "target"), asking), "own-cells")
    kth = home.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("worst"))
    queries = queries.join(kth, "query_id", "left").fillna(float("-inf"), ["worst"])
    worst = queries.groupBy("from_cell").agg(F.min("worst").alias("worst")).collect()  # MOST_CENTRES rows
    nodes = {cell: Node(np.empty(0), centres[cell], radius[cell]) for cell in radius} if wanted else {}
    open_pairs = [(row.from_cell, cell) for row in worst for cell in nodes if cell != row.from_cell and _bound(nodes[row.from_cell], nodes[cell]) >= row.worst]
    ways = spark.createDataFrame(open_pairs, "from_cell int, target int")
    asked: Counter[int] = Counter()
    for start, cell in open_pairs:
        asked[cell] += asking[start]
    away = searched(queries.join(F.broadcast(ways), "from_cell").select("query_id", "query", "worst", "target"), asked)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    every = home.unionByName(away).withColumn("rank", F.row_number().over(best))
    return every.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
