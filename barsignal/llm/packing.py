"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The published split rule of the vocabulary, written without nested alternatives for speed.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"

PIECES = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte-level BPE ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}


class Packer:
    """Places runs of tokens into a fixed number of open windows.

    A run goes into the open window with the least room that still holds it. When none holds it,
    the fullest window takes as much of the run as fits and is emitted full; the rest is placed
    again. ``finish`` merges what the open windows still hold into full windows. The last remainder
    is cut into lengths that are powers of two, which need no padding.
    """

    def __init__(self, length: int, windows: int, first_id: int):
        self.length, self.next_id = length, first_id
        self.open: list[list[tuple]] = [[] for _ in range(windows)]
        self.room = np.full(windows, length)
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self.emit([(doc_id, start, total, ids[start : start + self.length])])
            start += self.length
        while start < total:
            left = total - start
            fits = np.where(self.room >= left, self.room, self.length + 1)
            at = int(fits.argmin())
            if fits[at] > self.length:
                at = int(self.room.argmin())
            taken = min(left, int(self.room[at]))
            self.open[at].append((doc_id, start, total, ids[start : start + taken]))
            self.room[at] -= taken
            start += taken
            if not self.room[at]:
                self.emit(self.open[at])
                self.open[at], self.room[at] = [], self.length

    def finish(self) -> None:
        pieces = [piece for at in np.argsort(self.room, kind="stable") for piece in self.open[at]]
        held = sum(len(piece[3]) for piece in pieces)
        while held:
            want = self.length if held >= self.length else 1 << (held.bit_length() - 1)
            held -= want
            window = []
            while want:
                doc_id, start, total, ids = pieces.pop(0)
                if len(ids) > want:
                    pieces.insert(0, (doc_id, start + want, total, ids[want:]))
                    ids = ids[:want]
                window.append((doc_id, start, total, ids))
                want -= len(ids)
            self.emit(window)


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 1024, windows: int = 64) -> DataFrame:
    """Pack the whole text of every row of ``docs`` (``doc_id``, ``text``) into sequences.

    Returns one row per piece of a document: its tokens (``ids``, little-endian unsigned 32-bit),
    where they start in the document, the document's token count, and the sequence and offset they
    were placed at. Every document ends with token 0, so a null or empty text is one token long.
    Sequences have ``length`` tokens; each partition leaves at most log2(``length``) shorter ones,
    whose lengths are powers of two. Each partition is packed in one pass that holds ``windows``
    open sequences, without a shuffle. Repeated rows are packed each time, other columns are
    ignored, and an empty table gives no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # the vocabulary's size is fixed
    special = {END_OF_TEXT: len(ranks)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens=special)
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [*[pa.int64()] * 6, pa.binary()]

        def flush(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        packer = Packer(length, windows, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                packer.add(doc_id, np.append(ids, 0).astype("<u4"))
                if len(packer.done) >= 2000:
                    yield flush(packer.done)
                    packer.done = []
        packer.finish()
        yield flush(packer.done)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES)
