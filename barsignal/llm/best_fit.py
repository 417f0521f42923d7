"""Packing whole documents into as few training sequences as possible by the sum-of-squares rule."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsignal.llm.packing import END_OF_TEXT, SPLIT

#: Documents and bytes of text whose pieces are packed together in one task. A larger group would
#: save less than one sequence in a thousand.
GROUP_DOCUMENTS = 8192
GROUP_BYTES = 32 << 20

PIECES = "doc_id long, piece int, start long, length long, ids binary, dealt long"


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, end_id: int = 2) -> DataFrame:
    """The tokens of every row of ``docs`` (``doc_id``, ``text``) in pieces of at most ``length``.

    Every document ends with token ``end_id``, so a null or empty text is one token long. Only
    documents longer than ``length`` are cut; their first piece takes what whole pieces leave over.
    ``ids`` holds little-endian unsigned 32-bit tokens, ``dealt`` a number of its own for each piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary's size is fixed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={END_OF_TEXT: len(ranks)}
        )
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
        number, rows = TaskContext.get().partitionId() << 40, []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                for piece, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes(), number))
                    number += 1
                    if len(rows) >= 2000:
                        yield flush()
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)


def place(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, given in the order of placing.

    Of the open sequences with room, a piece goes to the one that makes the sum of the squared counts
    of open sequences per gap smallest: no gap becomes common, so later pieces of every size find one
    that they fill. Among equals the smallest gap wins. A new sequence is opened when none has room.
    """
    count = np.zeros(length + 1, np.int64)
    waiting = defaultdict(list)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        # Taking a sequence with gap g lowers count[g] by one and raises count[g - size] by one.
        change = 2 * (count[: length + 1 - size] - count[size:]) + 2
        change[0] = 1 - 2 * count[size]  # a full sequence is closed, not counted
        change[count[size:] == 0] = 2 * len(lengths) + 2
        gap = int(change.argmin()) + size
        if count[gap]:
            at = waiting[gap].pop()
            count[gap] -= 1
        else:
            gap, at, used = length, used, used + 1
        if gap > size:
            waiting[gap - size].append(at)
            count[gap - size] += 1
        sequence[i], offset[i] = at, length - gap
    return sequence, offset


def _placed(length: int) -> Callable[[pa.Table], pa.Table]:
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("dealt")
        sizes = pieces.column("length").to_numpy()
        order = np.argsort(-sizes, kind="stable")  # what is placed last fills the gaps best if it is short
        sequence, offset = place(sizes[order], length)
        pieces = pieces.take(order)
        first = pieces.column("group").to_numpy() << 32
        pieces = pieces.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
        return pieces.drop_columns(["group", "dealt"])

    return run


def pack_pieces(pieces: DataFrame, groups: int, length: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` and a ``dealt`` number.

    Pieces are dealt evenly to ``groups`` and each group is packed by itself. All other columns are
    shuffled along and kept, so leave out ``ids`` where a digest of them is enough. Repeated rows are
    placed each time, and no pieces give no sequences.
    """
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("dealt"), F.lit(groups)).cast("long"))
    kept = [field for field in pieces.schema if field.name != "dealt"]
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return grouped.groupBy("group").applyInArrow(_placed(length), T.StructType([*kept, *added]))


def group_count(docs: DataFrame) -> int:
    """How many groups keep each within ``GROUP_DOCUMENTS`` documents and ``GROUP_BYTES`` of text."""
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    return max(1, -(-rows // GROUP_DOCUMENTS), -(-size // GROUP_BYTES))
