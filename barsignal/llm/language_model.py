"""Scores of texts under a stupid-backoff language model of their own corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsignal.llm.words import mix, text_slices, word_hashes

#: Slots of the hashed table that finds what may be frequent: half for words, half for word pairs.
SLOTS = 1 << 20
CHUNKS = 64
#: Every task holds the counts of words with more than this share of all words,
FREQUENT_WORD_SHARE = 1 / (1 << 18)
#: and of pairs that are more frequent than both of these, as a count and as a share of all words.
FREQUENT, FREQUENT_SHARE = 1_000, 1 / 8192
#: Occurrences of pairs that one task counts.
BUCKET_PAIRS = 2_000_000
BACKOFF = 0.4


PAIR = np.dtype([("key", "u4"), ("text", "u4"), ("backoff", "f4")])
#: What is sent to the task that counts a rare ``word``: one of the uses below, with the hash of the pair.
USE = np.dtype([("word", "u4"), ("key", "u4"), ("text", "u4"), ("rest", "f4"), ("kind", "u1")])
#: Before another word, after a frequent word, after a rare word, first in a text, last in a text.
BEFORE, AFTER_FREQUENT, AFTER_RARE, FIRST, LAST = range(5)
SUM = np.dtype([("text", "u4"), ("score", "f4")])
TEXT = np.dtype([("id", "i8"), ("words", "i8"), ("known", "f8")])
NO_ID = -(1 << 63)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of each slice, word hashes, the row of each word, and whether it is its row's first."""
    for start, stop in text_slices(batch.column(1)):
        words, firsts, _ = word_hashes(batch.column(1)[start:stop])
        row = np.repeat(np.arange(stop - start), np.diff(firsts))
        opening = np.ones(len(words), bool)
        opening[1:] = row[1:] != row[:-1]
        yield start, stop, words, row, opening


def _pairs(words: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the second word of every pair inside a text, and the pair's hash."""
    second = np.flatnonzero(~opening)
    return second, mix(words[second - 1] * np.uint64(0x9E3779B97F4A7C15) + words[second])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20) & np.uint64(SLOTS // 2 - 1)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = np.zeros(SLOTS, np.uint32)
    for batch in batches:
        for _, _, words, _, opening in _slices(batch):
            np.add.at(table, _slot(words), 1)
            np.add.at(table, SLOTS // 2 + _slot(_pairs(words, opening)[1]), 1)
    parts = [part.tobytes() for part in np.split(table, CHUNKS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "counts"])


def _add(tables: pa.Table) -> pa.Table:
    total = np.zeros(SLOTS // CHUNKS, np.int64)
    for counts in tables.column("counts"):
        total += np.frombuffer(counts.as_py(), np.uint32)
    return pa.table({"chunk": tables.column("chunk")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _count_likely(batches: Iterator[pa.RecordBatch], likely: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Exact counts of the words (kind 0) and pairs (kind 1) whose slots are marked in ``likely``."""
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64)) for _ in range(2)]
    for batch in batches:
        for _, _, words, _, opening in _slices(batch):
            for kind, hashes in enumerate((words, _pairs(words, opening)[1])):
                keys, counts = np.unique(hashes[likely[kind * (SLOTS // 2) + _slot(hashes)]], return_counts=True)
                keys, at = np.unique(np.concatenate([found[kind][0], keys]), return_inverse=True)
                found[kind] = keys, np.bincount(at, np.concatenate([found[kind][1], counts]), len(keys)).astype(np.int64)
    for kind, (keys, counts) in enumerate(found):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts)], ["kind", "key", "n"])


def _look_up(hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each hash in a sorted table, 0 if it has none."""
    if not len(keys):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return np.where(keys[at] == hashes, counts[at], 0)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _unpacked(blobs: list[bytes], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The records of all rows, and each record's text, with the row in the upper half."""
    packed = [np.frombuffer(x, kind) for x in blobs]
    records = np.concatenate([np.empty(0, kind), *packed])
    return records, records["text"].astype(np.int64) + np.repeat(np.arange(len(packed)) << 32, [len(x) for x in packed])


def _by_text(text: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows sorted by ``keys`` and ``text``: where each text's rows of a key start, how many they
    are, and how many rows of that key other texts have."""
    new_key = np.ones(len(text), bool)
    new_key[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    new_text = new_key.copy()
    new_text[1:] |= text[1:] != text[:-1]
    starts = np.flatnonzero(new_text)
    own = np.diff(np.append(starts, len(text)))
    everywhere = np.diff(np.append(np.flatnonzero(new_key), len(text)))
    return starts, own, everywhere[(np.cumsum(new_key) - 1)[starts]] - own


def _score_uses(uses: np.ndarray, text: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts and what the uses of rare words add to their scores.

    A word's count is the number of times it stands before another word or last in a text.
    """
    order = np.lexsort((text, uses["key"], uses["kind"], uses["word"]))
    uses, text = uses[order], text[order]
    starts, own, others = _by_text(text, uses["word"], uses["kind"], uses["key"])
    _, word = np.unique(uses["word"], return_inverse=True)
    count = np.log(np.maximum(np.bincount(word, (uses["kind"] == BEFORE) | (uses["kind"] == LAST)), 1))[word[starts]]
    kind, rest, seen, share = uses["kind"][starts], uses["rest"][starts], np.log(np.maximum(others, 1)), count - np.log(total)
    known = np.select([kind == BEFORE, kind == AFTER_FREQUENT], [seen - count, seen + rest], 0.0)
    backed_off = np.where(kind == BEFORE, rest, np.log(BACKOFF) + share)
    return text[starts], own * np.select([kind == FIRST, kind == LAST, others > 0], [share, 0.0, known], backed_off)


def _score_bucket(rows: pa.Table, total: int) -> pa.Table:
    """Look up the pairs and rare words of one hash range in the counts of all texts and sum by text.

    A text's own occurrences are left out of the pair count it is scored with. Rows that describe
    texts pass through.
    """
    described = rows.column("pairs").is_null()
    passed, rows = rows.filter(described), rows.filter(pc.invert(described))
    pairs, text = _unpacked(rows.column("pairs").to_pylist(), PAIR)
    order = np.lexsort((text, pairs["key"]))
    pairs, text = pairs[order], text[order]
    starts, own, others = _by_text(text, pairs["key"])
    score = own * np.where(others > 0, np.log(np.maximum(others, 1)), pairs["backoff"][starts])
    used, more = _score_uses(*_unpacked(rows.column("uses").to_pylist(), USE), total)
    found, inverse = np.unique(np.concatenate([text[starts], used]), return_inverse=True)
    sums = np.empty(len(found), SUM)
    sums["text"], sums["score"] = found & 0xFFFFFFFF, np.bincount(inverse, np.concatenate([score, more]), len(found))
    cuts = np.searchsorted(found >> 32, np.arange(len(rows) + 1))
    blobs = [*passed.column("texts").to_pylist(), *[None] * len(rows)]
    scores = [*[None] * len(passed), *(sums[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:]))]
    blocks = pa.concat_arrays([*passed.column("block").chunks, *rows.column("block").chunks])
    return pa.table({"block": blocks, "texts": pa.array(blobs, pa.binary()), "sums": pa.array(scores, pa.binary())})


def _finish(rows: pa.Table) -> pa.Table:
    """Add up what is known of the texts of one slice."""
    texts = np.concatenate([np.frombuffer(x, TEXT) for x in rows.column("texts").drop_null().to_pylist()])
    total = texts["known"].copy()
    for sums in rows.column("sums").drop_null().to_pylist():
        part = np.frombuffer(sums, SUM)
        total[part["text"]] += part["score"]
    ids = pa.array(texts["id"], mask=texts["id"] == NO_ID)
    mean = np.divide(total, texts["words"], out=np.zeros(len(total)), where=texts["words"] > 0)
    return pa.table({"doc_id": ids, "words": texts["words"], "log_score": total, "mean_log_score": pa.array(mean, mask=texts["words"] == 0)})


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Mean log probability per word of every row of ``docs`` (``doc_id``, ``text``).

    A word's probability after another is the pair's count over the first word's count. A pair that
    no other text has backs off to 0.4 times the word's share of all words. Returns ``doc_id``,
    ``words``, ``log_score`` (natural log, summed) and ``mean_log_score``; a text without words has
    0 words, a score of 0 and a null mean. Repeated rows are scored each time and count as other
    texts for each other.

    Every task holds the exact counts of the frequent words and pairs, so that no task gets all their
    occurrences. Pairs of frequent words are sent to tasks by ranges of their hash, counted there over
    all texts, and the sums returned to the texts. A pair with a rare word goes where that word is
    counted; with two rare words it goes to both, as either count may be needed.
    """
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    tables = source.mapInArrow(_count, "chunk int, counts binary").groupBy("chunk").applyInArrow(_add, "chunk int, counts binary")
    parts = {row.chunk: np.frombuffer(row.counts, np.int64) for row in tables.collect()}  # CHUNKS rows
    table = np.concatenate([parts[i] for i in range(CHUNKS)]) if parts else np.zeros(SLOTS, np.int64)
    total = max(1, int(table[: SLOTS // 2].sum()))
    buckets = -(-total // BUCKET_PAIRS)
    least = np.array([total * FREQUENT_WORD_SHARE, max(FREQUENT, total * FREQUENT_SHARE)])
    likely = spark.sparkContext.broadcast(table > np.repeat(least, SLOTS // 2))
    counted = source.mapInArrow(lambda batches: _count_likely(batches, likely.value), "kind int, key long, n long")
    counted = counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))
    # At most 1 / FREQUENT_WORD_SHARE words and 1 / FREQUENT_SHARE pairs.
    often = counted.where(F.col("n") > F.when(F.col("kind") == 0, float(least[0])).otherwise(float(least[1]))).toArrow()
    kind, keys, counts = (often.column(name).to_numpy() for name in ("kind", "key", "n"))
    frequent = []
    for k in range(2):
        mine = keys[kind == k].view(np.uint64)
        order = np.argsort(mine)
        frequent.append((mine[order], counts[kind == k][order]))
    shared = spark.sparkContext.broadcast(frequent)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each slice: one row on its texts, and its pairs and rare words by range of their hash."""
        (word_table, pair_table), block = shared.value, TaskContext.get().partitionId() << 32
        kinds = {"block": pa.int64(), "bucket": pa.int32(), "texts": pa.binary(), "pairs": pa.binary(), "uses": pa.binary()}
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for start, stop, words, row, opening in _slices(batch):
                size = stop - start
                counts = _look_up(words, *word_table)
                rare, count = counts == 0, np.log(np.maximum(counts, 1))
                share = count - np.log(total)
                second, hashes = _pairs(words, opening)
                first = second - 1
                common = ~rare[first] & ~rare[second]
                backoff = np.log(BACKOFF) + share[second] + count[first]
                texts = np.empty(size, TEXT)
                texts["id"], texts["words"] = ids[start:stop], np.bincount(row, minlength=size)
                known = opening & ~rare
                texts["known"] = np.bincount(row[known], share[known], size) - np.bincount(row[second[common]], count[first[common]], size)

                everywhere = np.where(common, _look_up(hashes, *pair_table), 0)
                often = np.flatnonzero(everywhere)
                often = often[np.lexsort((row[second[often]], hashes[often]))]
                starts, own, _ = _by_text(row[second[often]], hashes[often])
                at = often[starts]
                others = everywhere[at] - own
                texts["known"] += np.bincount(row[second[at]], own * np.where(others > 0, np.log(np.maximum(others, 1)), backoff[at]), size)

                sent = np.flatnonzero(common & (everywhere == 0))
                pairs = np.empty(len(sent), PAIR)
                pairs["key"], pairs["text"], pairs["backoff"] = hashes[sent] & np.uint64(0xFFFFFFFF), row[second[sent]], backoff[sent]
                last = np.append(opening[1:], True)[: len(words)]
                before, after = np.flatnonzero(rare[first]), np.flatnonzero(rare[second])
                alone = np.zeros(len(words), np.uint64)
                uses, anchors = [], []
                for kind, at, key, rest in (
                    (BEFORE, first[before], hashes[before], np.where(rare[second[before]], 0, np.log(BACKOFF) + share[second[before]])),
                    (np.where(rare[first[after]], AFTER_RARE, AFTER_FREQUENT), second[after], hashes[after], -count[first[after]]),
                    (FIRST, np.flatnonzero(rare & opening), alone[rare & opening], 0),
                    (LAST, np.flatnonzero(rare & last), alone[rare & last], 0),
                ):
                    use = np.empty(len(at), USE)
                    use["word"], use["key"], use["text"] = words[at] & np.uint64(0xFFFFFFFF), key & np.uint64(0xFFFFFFFF), row[at]
                    use["rest"], use["kind"] = rest, kind
                    uses.append(use)
                    anchors.append(words[at])
                blobs = []
                for records, where in ((pairs, hashes[sent]), (np.concatenate(uses), np.concatenate(anchors))):
                    bucket = _bucket(where, buckets)
                    order = np.argsort(bucket, kind="stable")
                    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                    records = records[order]
                    blobs.append([records[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])])
                out = [(block, block % buckets, texts.tobytes(), None, None)]
                out += [(block, k, None, *both) for k, both in enumerate(zip(*blobs)) if any(both)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds.values())], list(kinds))
                block += 1

    sent = source.mapInArrow(spread, "block long, bucket int, texts binary, pairs binary, uses binary")
    scored = sent.groupBy("bucket").applyInArrow(lambda rows: _score_bucket(rows, total), "block long, texts binary, sums binary")
    return scored.groupBy("block").applyInArrow(_finish, "doc_id long, words long, log_score double, mean_log_score double")
