"""Long passages that occur in more than one text, even where some of their words differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsignal.llm.id_filter import possibly_in
from barsignal.llm.words import mix, shingle_hashes, text_slices, word_hashes
from barsignal.session import stored

#: Short seeds lie between changed words even where every fifth word differs; of their hashes, one in
#: ``SHORT_KEPT`` is kept.
SEED_WORDS, SHORT_KEPT = 4, 2
#: Long seeds are rarer, so that more of them lead to the text that shares the whole passage. Of
#: ``WINDOW`` consecutive ones at least one is kept, the same in every text.
LONG_WORDS, WINDOW = 6, 10
#: Words added on both sides of a chain before it is aligned.
MARGIN = 32
#: What a skipped word costs in a chain, against 1 for each word of a matching seed.
GAP = 0.1


def run_words(least: int) -> int:
    """Words that any ``least`` equal words share from a kept long seed on: one of the first ``WINDOW`` is kept."""
    return max(LONG_WORDS, least - WINDOW + 1)


def _runs(long: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` words from each long seed on, 0 where the text has fewer."""
    out, whole = np.zeros(len(at), np.uint64), at + length - LONG_WORDS < len(long)
    for step in [*range(0, length - LONG_WORDS, LONG_WORDS), length - LONG_WORDS]:
        out[whole] = mix(out[whole] * np.uint64(0x9E3779B97F4A7C15) + long[at[whole] + step])
    return out >> np.uint64(33)


def _seeds(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and positions of the seeds that are kept, and hashes of the runs that long ones start.

    A seed that occurs again in a text gets another hash each time: its n-th occurrence here
    matches the n-th elsewhere, so repetitive texts have no more matches than words. Long seeds that
    start different runs are counted apart, so that a run is found wherever a text has it.
    """
    if len(words) < LONG_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    short, long = shingle_hashes(words, SEED_WORDS), shingle_hashes(words, LONG_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(long, min(WINDOW, len(long)))
    kept = np.unique(windows.argmin(1) + np.arange(len(windows)))
    some = np.flatnonzero(short % np.uint64(SHORT_KEPT) == 0)
    hashes, at = np.concatenate([long[kept], short[some]]), np.concatenate([kept, some])
    # A text with fewer words than a passage has none to compare a run with.
    runs = np.zeros(len(at), np.uint64)
    if len(words) >= least:
        runs[: len(kept)] = _runs(long, kept, run_words(least))
    own = hashes + runs * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(own, kind="stable")
    own = own[order]
    nth = np.arange(len(own)) - np.searchsorted(own, own)
    # 48 bits are enough, as the words of every match are compared, and take less room.
    return mix(hashes[order] + nth.astype(np.uint64)) & np.uint64(0xFFFFFFFFFFFF0000), at[order], runs[order]


def _sample(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in text_slices(batch.column(1)):
            words, firsts, _ = word_hashes(batch.column(1)[start:stop])
            found = [_seeds(words[a:b], least) for a, b in zip(firsts[:-1], firsts[1:])]
            ids = batch.column(0)[start:stop].to_numpy(zero_copy_only=False)
            seeds, at, runs = (np.concatenate(parts) for parts in zip(*found))
            # Run and position share a number, and columns stand in the order in which they compress best.
            place = (runs << np.uint64(32)) + at.astype(np.uint64)
            doc_id = pa.array(np.repeat(ids, [len(h) for h, _, _ in found]), pa.int64())
            yield pa.RecordBatch.from_arrays([*(pa.array(c.view(np.int64)) for c in (seeds, place)), doc_id], ["seed", "place", "doc_id"])


def _matches(at: np.ndarray, other_at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Matching seeds of two texts. A position below 0 stands for a run of ``length`` equal words from
    ``-1 - at`` on, of which the first, middle and last seed are given, once for runs that overlap."""
    run = at < 0
    if not run.any():
        return at, other_at
    here, there = np.where(run, -1 - at, at), other_at
    a, b = here[run], there[run]
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    alone = np.append(True, (np.diff(b - a) != 0) | (np.diff(a) > length))
    steps = np.array([(length - SEED_WORDS) // 2, length - SEED_WORDS])
    more = ((side[alone, None] + steps).ravel() for side in (a, b))
    pairs = np.unique(np.stack([np.concatenate(sides) for sides in zip((here, there), more)]), axis=1)
    return pairs[0], pairs[1]


def chains(here: np.ndarray, there: np.ndarray, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Runs of matches that go forward in both texts, as their positions in each.

    A chain scores the words its seeds match less the cost of gaps. The best chain that ends in a
    match extends the best one to its left in both texts, which a Fenwick tree of prefix maxima over
    the other text's positions finds in logarithmic time. Chains that cannot reach ``least`` words,
    or whose seeds match fewer than a quarter of them, are left out; every match belongs to one
    chain at most.
    """
    order = np.lexsort((-there, here))
    here, there = here[order], there[order]
    rank = np.searchsorted(np.unique(there), there) + 1
    size = int(rank.max(initial=0))
    tree = [(-np.inf, -1)] * (size + 1)
    score, before = np.zeros(len(here)), np.full(len(here), -1)
    for i in range(len(here)):
        best, at = (-np.inf, -1), int(rank[i]) - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        score[i] = SEED_WORDS
        if best[1] >= 0:
            j = best[1]
            step = min(SEED_WORDS, here[i] - here[j], there[i] - there[j])
            joined = score[j] + step - GAP * (here[i] - here[j] + there[i] - there[j] - 2 * step)
            if joined > score[i]:
                score[i], before[i] = joined, j
        # Gap costs grow with both positions, so adding them makes scores comparable from anywhere.
        entry, at = (score[i] + GAP * (here[i] + there[i]), i), int(rank[i])
        while at <= size:
            tree[at] = max(tree[at], entry)
            at += at & -at
    used, out = np.zeros(len(here), bool), []
    for last in np.argsort(-score, kind="stable"):
        path = []
        while last >= 0 and not used[last]:
            used[last] = True
            path.append(last)
            last = before[last]
        if not path:
            continue
        a, b = here[path[::-1]], there[path[::-1]]
        matched = SEED_WORDS + int(np.minimum(np.diff(a), SEED_WORDS).sum())
        if matched >= least // 4 and a[-1] - a[0] + SEED_WORDS + 2 * MARGIN >= least:
            out.append((a, b))
    return out


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How many leading words to add, and how many of them are equal: equal words gain what others cost."""
    n = min(len(a), len(b), MARGIN)
    same = a[:n] == b[:n]
    gain = np.cumsum(np.where(same, 1, -1))
    taken = int(gain.argmax()) + 1 if n and gain.max() > 0 else 0
    return taken, int(same[:taken].sum())


def _fill(a: np.ndarray, b: np.ndarray, start: tuple[int, int], end: tuple[int, int], missing: int) -> tuple[int, int, int]:
    """Words to add before and after two spans so that they have ``missing`` more, and how many of them are
    equal: as many as can be. Without enough words on both sides none are added."""
    left, right = min(start), min(len(a) - end[0], len(b) - end[1])
    if not 0 < missing <= left + right:
        return 0, 0, 0
    before = np.arange(max(0, missing - right), min(left, missing) + 1)
    same = [a[start[0] - before[-1] : start[0]][::-1] == b[start[1] - before[-1] : start[1]][::-1],
            a[end[0] : end[0] + missing - before[0]] == b[end[1] : end[1] + missing - before[0]]]
    sums = [np.append(0, side.cumsum()) for side in same]
    equal = sums[0][before] + sums[1][missing - before]
    best = int(equal.argmax())
    return int(before[best]), missing - int(before[best]), int(equal[best])


def align(a: np.ndarray, b: np.ndarray, here: np.ndarray, there: np.ndarray, least: int = 0) -> tuple[int, int, int, int, float]:
    """Align two runs of words along a chain of seeds: both spans and the share of equal words.

    Between seeds at the same distance words are compared one to one. Where words were inserted or
    removed, those next to the seeds on either side are. Both ends are extended as long as that
    gains more equal words than others, and then up to ``least`` words.
    """
    shift = there - here
    before, equal = _extend(a[: here[0]][::-1], b[: there[0]][::-1])
    i, j = int(here[0]), int(there[0])
    start = i - before, j - before
    for run in np.split(np.arange(len(here)), np.flatnonzero(np.diff(shift)) + 1):
        d, end = int(shift[run[0]]), int(here[run[-1]]) + SEED_WORDS
        x = max(int(here[run[0]]), i, j - d)
        if x >= end:
            continue
        n = min(x - i, x + d - j)
        if n:
            left, right = a[i : i + n] == b[j : j + n], a[x - n : x] == b[x + d - n : x + d]
            prefix, suffix = (n if same.all() else int(same.argmin()) for same in (left, right[::-1]))
            equal += min(n, prefix + suffix)
        equal += int((a[x:end] == b[x + d : end + d]).sum())
        i, j = end, end + d
    after, more = _extend(a[i:], b[j:])
    i, j = i + after, j + after
    before, after, filled = _fill(a, b, start, (i, j), least - (i - start[0]))
    start, i, j = (start[0] - before, start[1] - before), i + after, j + after
    return start[0], i, start[1], j, (equal + more + filled) / max(i - start[0], j - start[1])


def repeated_passages(docs: DataFrame, least: int = 50, alike: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that a text of ``docs`` shares with an earlier one.

    Returns ``doc_id``, ``start_word``, ``end_word``, ``other_doc_id``, ``other_start_word``,
    ``other_end_word`` and ``identity``, the share of equal words, which is at least ``alike``. A
    passage in many texts is reported for each against the one with the least id, not for all pairs.
    Rows without an id and repeats within one text are left out; of rows with equal ids one text is
    used. Null, empty and short texts have no passages.

    Texts are reduced to hashed seeds of four and six words, sampled alike everywhere. A seed in several texts
    links each to the first, and to the first in which nearly a whole passage follows it: where a
    passage's seeds have different first texts, none of these may have the passage. Links between two
    texts are chained in order, and the words around each chain are aligned.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    seeds = source.mapInArrow(lambda batches: _sample(batches, least), "seed long, place long, doc_id long")

    def first(column: str, *keys: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.first(column).over(earlier)

    position = lambda place: F.col(place).bitwiseAND(0xFFFFFFFF).cast("int")
    linked = seeds.select("*", first("doc_id", "seed").alias("other"), first("place", "seed").alias("other_place"))
    linked = linked.withColumn("run", F.shiftright("place", 32)).where("run != 0 or doc_id > other")
    linked = linked.select("*", first("doc_id", "seed", "run").alias("holder"), first("place", "seed", "run").alias("holder_place"))
    short = F.struct("other", position("place").alias("at"), position("other_place").alias("other_at"))
    whole = F.struct(F.col("holder").alias("other"), (-1 - position("place")).alias("at"), position("holder_place").alias("other_at"))
    both = F.when(F.expr("run = 0 or doc_id = holder"), F.array(short)).when(F.expr("other = holder"), F.array(whole)).otherwise(F.array(short, whole))
    links = linked.where("doc_id > other").select("doc_id", F.explode(both).alias("link")).select("doc_id", "link.*")
    pairs = links.groupBy("doc_id", "other").agg(F.collect_set(F.struct("at", "other_at")).alias("seeds"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, matches = [], batch.column(2)
            firsts = matches.offsets.to_numpy()
            at, other_at = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in matches.values.flatten())
            for doc_id, other, start, stop in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), firsts[:-1], firsts[1:]):
                for a, b in chains(*_matches(at[start:stop], other_at[start:stop], run_words(least)), least):
                    # Aligning needs only the first and last of the seeds at one distance.
                    turns = np.diff(b - a) != 0
                    kept = np.append(True, turns) | np.append(turns, True)
                    a, b = a[kept], b[kept]
                    # From here on positions count from the start of the cut words.
                    a0, b0 = max(0, int(a[0]) - MARGIN), max(0, int(b[0]) - MARGIN)
                    ends = int(a[-1]) + SEED_WORDS + MARGIN, int(b[-1]) + SEED_WORDS + MARGIN
                    rows.append((doc_id, other, a0, ends[0], b0, ends[1], (a - a0).tobytes(), (b - b0).tobytes()))
            columns = list(zip(*rows)) or [[]] * 8
            kinds = [*[pa.int64()] * 6, pa.binary(), pa.binary()]
            names = ["doc_id", "other", "a0", "a1", "b0", "b1", "here", "there"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    enough = (F.size("seeds") * SEED_WORDS >= least // 4) | (F.array_min("seeds")["at"] < 0)
    found = pairs.where(enough).mapInArrow(
        chained, "doc_id long, other long, a0 long, a1 long, b0 long, b1 long, here binary, there binary"
    )
    found = stored(found, "chains")
    sides = found.select(F.explode(F.array(
        F.struct("doc_id", F.col("a0").alias("start"), F.col("a1").alias("end")),
        F.struct(F.col("other").alias("doc_id"), F.col("b0").alias("start"), F.col("b1").alias("end")),
    ))).select("col.*").distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words of each wanted span, as hashes of 32 bits: enough to compare one word with one other."""
        last, words = None, np.empty(0, np.uint64)
        for batch in batches:
            spans = []
            for row, (doc_id, start, end) in enumerate(zip(*(batch.column(i).to_pylist() for i in range(3)))):
                if doc_id != last:
                    last, words = doc_id, word_hashes(batch.column(3)[row : row + 1])[0]
                spans.append(words[start:end].astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(spans, pa.binary())], ["doc_id", "start", "end", "words"])

    wanted = sides.select("doc_id").distinct()
    texts = possibly_in(source, wanted).join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    words = stored(sides.join(texts, "doc_id").select("doc_id", "start", "end", "text")
                   .mapInArrow(cut, "doc_id long, start long, end long, words binary"), "passages")
    mine = words.toDF("doc_id", "a0", "a1", "words")
    others = words.toDF("other", "b0", "b1", "other_words")
    both = found.join(mine, ["doc_id", "a0", "a1"]).join(others, ["other", "b0", "b1"])

    @F.arrow_udf("a0 long, a1 long, b0 long, b1 long, identity double")
    def aligned(a: pa.Array, b: pa.Array, here: pa.Array, there: pa.Array) -> pa.Array:
        out = []
        for row in zip(a, b, here, there):
            kinds = (np.uint32, np.uint32, np.int64, np.int64)
            out.append(align(*(np.frombuffer(value.as_py(), kind) for value, kind in zip(row, kinds)), least))
        columns = list(zip(*out)) or [[]] * 5
        names = ["a0", "a1", "b0", "b1", "identity"]
        return pa.StructArray.from_arrays([pa.array(c, pa.float64() if n == "identity" else pa.int64()) for c, n in zip(columns, names)], names)

    result = both.select("doc_id", "other", "a0", "b0", aligned("words", "other_words", "here", "there").alias("x"))
    result = result.select(
        "doc_id", (F.col("a0") + F.col("x.a0")).alias("start_word"), (F.col("a0") + F.col("x.a1")).alias("end_word"),
        F.col("other").alias("other_doc_id"), (F.col("b0") + F.col("x.b0")).alias("other_start_word"),
        (F.col("b0") + F.col("x.b1")).alias("other_end_word"), F.col("x.identity").alias("identity"),
    )
    return result.where((F.col("end_word") - F.col("start_word") >= least) & (F.col("identity") >= alike)).distinct()
