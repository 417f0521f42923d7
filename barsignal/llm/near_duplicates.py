"""Groups of texts whose sets of word shingles are nearly equal, found exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.components import connected_components
from barsignal.llm.id_filter import possibly_in
from barsignal.llm.words import mix, shingle_hashes, text_slices, word_hashes
from barsignal.session import stored

#: Texts compared with each other in one tile; larger groups are cut into a grid of tiles.
TILE_ROWS = 400

#: Counters that tell common shingles from others. Shingles share them by hash, so what stands out is
#: found in more than a few texts of a thousand, however many there are.
COUNTERS = 1 << 18


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's shingles as sorted distinct hashes, and their lengths in bytes."""
    for start, stop in text_slices(texts):
        hashes, firsts, lengths = word_hashes(texts[start:stop])
        ends = np.append(0, np.cumsum(lengths))
        for a, b in zip(firsts[:-1], firsts[1:]):
            shingles = shingle_hashes(hashes[a:b], width)
            size = min(width, b - a)
            found, first = np.unique(shingles, return_index=True)
            yield found, (ends[a + size : b + 1] - ends[a : b + 1 - size])[first]


def _bitmap(shingles: np.ndarray) -> bytes:
    """A signature of two to four bits for each shingle, in whole 64-bit words."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    marks = np.zeros(bits, np.uint8)
    marks[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return np.packbits(marks).tobytes()


def _how_common(texts: DataFrame, width: int) -> np.ndarray:
    """For each counter, how many times its count doubles the mean of all, from 0 to 15."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for shingles, _ in _sets(batch.column(0), width):
                np.add.at(counts, (shingles % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])

    counts = np.zeros(COUNTERS)
    for row in texts.mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        counts[row["counter"]] = row["n"]
    return np.clip(np.log2(np.maximum(counts / max(counts.mean(), 1), 1)), 0, 15).astype(np.uint64)


def _describe(width: int, percent: int, common: Broadcast) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles, lengths in _sets(batch.column(1), width):
                n = len(shingles)
                # Common shingles come last, and long ones before short ones, which are made of common
                # words: so few texts have a leading shingle in common by chance.
                times = common.value[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                short = np.uint64(0xFFF) - np.minimum(lengths, 0xFFF).astype(np.uint64)
                order = times << np.uint64(60) | short << np.uint64(48) | shingles >> np.uint64(16)
                leading = n - -(-n * percent // 100) + 1 if n else 0
                keys = np.sort(np.partition(order, leading - 1)[:leading]) if leading < n else order
                digest = [int(mix(shingles ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
                rows.append((n, *digest, keys.view(np.int64), _bitmap(shingles) if n else b""))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n", "first", "second", "keys", "bitmap"],
            )

    return run


def _reach(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first item of its group, where ``near(i, others)`` tells which
    others an item is linked to. Items already reached are not compared again."""
    group, rest = np.arange(count), np.arange(count)
    while len(rest):
        first, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            linked = near(queue.pop(), rest)
            group[rest[linked]] = first
            queue.extend(rest[linked])
            rest = rest[~linked]
    return group


class _Bitmaps:
    """Upper bounds of overlaps from bit counts."""

    def __init__(self, sizes: np.ndarray, bitmaps: list[bytes], percent: int):
        width = min(map(len, bitmaps))
        self.bits = np.empty((len(bitmaps), width // 8), np.uint64)
        for row, raw in enumerate(bitmaps):
            marks = np.frombuffer(raw, np.uint8).reshape(-1, width)
            self.bits[row] = np.bitwise_or.reduce(marks, axis=0).view(np.uint64)
        self.sizes, self.percent = sizes, percent
        self.ones = np.bitwise_count(self.bits).sum(1, dtype=np.int64)

    def enough(self, shared: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (self.sizes[i] + self.sizes[others] - shared)

    def near(self, i: int, others: np.ndarray) -> np.ndarray:
        # A bit that only one text has set stands for at least one shingle the other lacks.
        common = np.bitwise_count(self.bits[i] & self.bits[others]).sum(1, dtype=np.int64)
        most = np.minimum(self.sizes[i] - self.ones[i], self.sizes[others] - self.ones[others]) + common
        return self.enough(most, i, others)


def _possible(percent: int) -> Callable:
    """Within a tile, groups of texts that the bit counts do not rule out."""

    def run(tile: pa.Table) -> pa.Table:
        ids = tile.column("rep").to_numpy()
        bitmaps = _Bitmaps(tile.column("n").to_numpy(), tile.column("bitmap").to_pylist(), percent)
        group = _reach(len(ids), bitmaps.near)
        out = []
        order = np.argsort(group, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(part) > 1:
                members = np.sort(ids[part])
                name = int(mix(members.view(np.uint64) + mix(np.arange(len(members), dtype=np.uint64))).sum(dtype=np.uint64).view(np.int64))
                out += [(name, int(i)) for i in members]
        names, members = zip(*out) if out else ((), ())
        return pa.table({"group": pa.array(names, pa.int64()), "rep": pa.array(members, pa.int64())})

    return run


def _linked(percent: int) -> Callable:
    """Within a group, links of each text to the first text it is connected with."""

    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("rep").to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows.column("shingles").to_pylist()]
        bitmaps = _Bitmaps(np.array([len(s) for s in sets]), [_bitmap(s) for s in sets], percent)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            out = bitmaps.near(i, others)
            close = np.flatnonzero(out)
            if len(close):
                joined = np.concatenate([sets[o] for o in others[close]])
                at = np.minimum(np.searchsorted(sets[i], joined), len(sets[i]) - 1)
                starts = np.append(0, np.cumsum(bitmaps.sizes[others[close]])[:-1])
                shared = np.add.reduceat(sets[i][at] == joined, starts, dtype=np.int64)
                out[close] = bitmaps.enough(shared, i, others[close])
            return out

        group = _reach(len(ids), near)
        moved = group != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) linked by a Jaccard similarity of at least ``percent`` %.

    A text's set holds its distinct runs of ``width`` words (white-space separated, A-Z lowered), or
    all its words as one run if it has fewer. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the least doc_id that links lead to. Texts without words are linked with
    nothing. Rows with a null id are left out, repeated rows come out repeatedly.

    1. Texts with equal sets are represented by the least doc_id among them.
    2. Two similar sets share one of the leading shingles of any common order, so texts meet at the
       least text that has a leading shingle in common with them. Shingles that many texts have come
       last in this order; it decides how many texts meet, not which are linked.
    3. Texts that meet are compared in tiles of neighbouring sizes, by bit counts that bound their
       overlap from above; large tiles are cut into a grid.
    4. The shingles of what remains are intersected exactly, and links joined to components.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    common = source.sparkSession.sparkContext.broadcast(_how_common(source.select("text"), width))
    sets = stored(
        source.mapInArrow(_describe(width, percent, common), "doc_id long, n long, first long, second long, keys array<long>, bitmap binary"),
        "shingle-sets",
    )
    same = ["n", "first", "second"]
    # Equal sets have equal keys and bitmaps, so any of them will do.
    chosen = sets.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"), F.first("bitmap").alias("bitmap"))
    chosen = stored(chosen, "equal-sets")

    # Counting the keys and joining the counts back use one shuffle. Without the default value, a null
    # test on one side only would make them two.
    keyed = chosen.select(F.coalesce("rep", F.lit(0)).alias("rep"), F.explode("keys").alias("key")).repartition("key")
    hubs = keyed.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("c")).where("c > 1").drop("c")
    met = keyed.join(hubs, "key").select("hub", "rep").distinct()

    # Similar sets differ in size by less than one band, so neighbouring bands share a tile. Where a
    # tile has no text of its own band, all its pairs are in the tile of the band before.
    band = F.floor(F.log(F.col("n").cast("double")) / (np.log(100 / percent) + 1e-6))
    tiles = met.join(chosen.select("rep", "n"), "rep").select("hub", "rep", F.posexplode(F.array(band, band + 1)).alias("above", "band"))
    tiles = stored(tiles, "tiles")
    sizes = tiles.groupBy("hub", "band").agg(F.count("*").alias("rows"), F.min("above").alias("above")).where("rows > 1 and above = 0").drop("above")
    grid = F.ceil(F.col("rows") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("grid")).cast("int")
    dealt = tiles.join(sizes, ["hub", "band"]).withColumn("grid", grid).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("grid") - 1)))
    dealt = dealt.select("hub", "band", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "rep")
    dealt = dealt.join(chosen.select("rep", "n", "bitmap"), "rep")
    possible = dealt.groupBy("hub", "band", "row", "column").applyInArrow(_possible(percent), "group long, rep long")
    possible = stored(possible.distinct(), "possible-groups")

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [found.tobytes() for found, _ in _sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary()), batch.column(2)], ["rep", "shingles", "group"])

    possible = possible.withColumnRenamed("rep", "doc_id")
    wanted = possible.select("doc_id").distinct()
    texts = possibly_in(source, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = texts.join(possible, "doc_id").select("doc_id", "text", "group").mapInArrow(shingled, "rep long, shingles binary, group long")
    links = links.groupBy("group").applyInArrow(_linked(percent), "a long, b long")
    roots = connected_components(links)
    found = chosen.join(roots, chosen.rep == roots.node, "left")
    found = stored(found.select(*same, F.coalesce("root", "rep").alias("component_id")), "components")
    return sets.select("doc_id", *same).join(found, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
