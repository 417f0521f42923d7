"""Word and shingle hashes of whole Arrow text columns, computed with numpy over the raw bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random value per byte: 0 for white space, A-Z the same as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[_SPACES] = 0
    return values


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into row ranges of about ``most`` bytes, so that memory stays bounded."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, the index of each row's first word, and the words'
    lengths in bytes.

    Words are runs of anything but ASCII white space, with A-Z taken as a-z. The second array has
    one entry more than there are rows. A null text has no words.
    """
    nothing = np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    raw = texts.buffers()
    offsets = np.frombuffer(raw[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return nothing
    data = np.frombuffer(raw[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    values = _byte_values()[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return nothing
    base, inverse = np.uint64(0xD6E8FEB86659FD93), np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
    powers = np.full(len(data), base)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values *= powers
    undo = np.full(len(data), inverse)
    undo[0] = 1
    np.multiply.accumulate(undo, out=undo)
    hashes = mix(np.add.reduceat(values, starts) * undo[starts])
    return hashes, np.searchsorted(starts, offsets), np.add.reduceat(inside, starts, dtype=np.int64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words of one text, or of the whole text if it has
    fewer words (none without words)."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(out)])
    return out
