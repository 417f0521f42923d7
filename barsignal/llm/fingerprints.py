"""Short digests of texts that stay close when a text is edited."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 512
#: Mean difference per bucket between digests without anything in common.
UNRELATED = 1.25
#: What a doubled length adds to the difference, in buckets that differ by one step.
LENGTH_STEP = 8


def _digest(text: str | None, tables: np.ndarray) -> str:
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) > 2:
        triplets = tables[0][data[:-2]] ^ tables[1][data[1:-1]] ^ tables[2][data[2:]]
        counts = np.bincount(triplets, minlength=BUCKETS)
    else:
        counts = np.zeros(BUCKETS, np.int64)
        counts[data] = 1
    quarters = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])
    codes = np.zeros(BUCKETS, np.uint8)
    for k in (1, 2, 3):
        codes += counts > quarters[k * BUCKETS // 4]
    packed = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return f"{min(255, round(8 * np.log2(len(data) + 1))):02x}{packed.tobytes().hex()}"


def fingerprint(text: Column) -> Column:
    """Digest of the whole text: its length and, for each bucket of hashed byte triplets, the
    quarter its count falls in. Equal texts have equal digests; a null text counts as empty."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        tables = np.random.Generator(np.random.PCG64(7)).integers(0, BUCKETS, (3, 256), np.uint16)
        return pa.array([_digest(value.as_py(), tables) for value in texts], pa.string())

    return digests(text)


def likeness(left: Column, right: Column) -> Column:
    """How alike two digests are, from 0 (unrelated) to 1 (equal); null if either is null.

    The difference sums the steps between the buckets' quarters and the difference in length, and
    is bounded by what unrelated texts reach.
    """

    @F.arrow_udf("double")
    def scores(a: pa.Array, b: pa.Array) -> pa.Array:
        known = pc.and_(a.is_valid(), b.is_valid())
        raw = [
            np.frombuffer(bytes.fromhex("".join(x.filter(known).to_pylist())), np.uint8).reshape(-1, BUCKETS // 4 + 1)
            for x in (a, b)
        ]
        left, right = (x.astype(np.int16) for x in raw)
        difference = np.abs(left[:, 0] - right[:, 0]) / 8 * LENGTH_STEP
        for shift in (0, 2, 4, 6):
            difference += np.abs((left[:, 1:] >> shift & 3) - (right[:, 1:] >> shift & 3)).sum(1)
        out = np.full(len(a), np.nan)
        out[known.to_numpy(zero_copy_only=False)] = np.maximum(0, 1 - difference / (BUCKETS * UNRELATED))
        return pa.array(out, mask=~known.to_numpy(zero_copy_only=False))

    return scores(left, right)
