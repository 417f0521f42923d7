"""Repair of the turn structure of conversations by the cheapest edits.

A sound conversation has an optional system turn and then a user and an assistant turn in alternation,
ended by the assistant, or no turn at all. Roles are told apart by their first letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"

DELETE, CHANGE, TRUNCATED = 4, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
KEEP = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEXT = (2, 2, 3, 2)  # the state after an inserted or relabelled turn; there is one choice in each
ROLE = {2: "user", 3: "assistant"}
COMPLETE = (0, 3)


def _moves(turns: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits at turn ``at``, in ASCII order: their letter, cost, and where they lead."""
    turn = turns[at] if at < len(turns) else ""
    if turn:
        yield "D", DELETE, at + 1, state
    yield "I", CHANGE, at, NEXT[state]
    if turn and turn != "x":
        kept, cut = KEEP.get((state, turn.lower())), TRUNCATED * turn.isupper()
        if kept:
            yield "K", cut, at + 1, kept
        yield "R", CHANGE + cut, at + 1, NEXT[state]


def _least_costs(turns: str) -> list[tuple[int, ...]]:
    """For each turn and state, the cheapest way to the end if a conversation could end anywhere.

    This never exceeds the real cost and falls short of it by two inserted turns at most.
    """
    costs = [(0, 0, 0, 0)]
    for at in range(len(turns) - 1, -1, -1):
        after = costs[-1]
        here = [min(cost + after[to] for _, cost, next_at, to in _moves(turns, at, state) if next_at > at) for state in range(4)]
        once = [min(here[s], CHANGE + here[NEXT[s]]) for s in range(4)]
        costs.append(tuple(min(once[s], CHANGE + once[NEXT[s]]) for s in range(4)))
    return costs[::-1]


def cheapest_repair(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound; of several the least in
    ASCII order.

    ``turns`` has a letter for each turn: the role's first letter (``o`` for other roles), a capital if
    the text is cut off, or ``x`` if the turn has to go. Edits are ``D`` delete (4), ``I`` insert an
    empty turn (3), ``K`` keep (0) and ``R`` relabel as user or assistant (3); a cut-off turn that
    stays adds 3. Found by iterative-deepening A*: the first sound end of a depth-first search in ASCII
    order, under the lowest bound that has one.
    """
    least = _least_costs(turns)
    bound = least[0][0]
    while True:
        # Depth first within the bound. ``failed`` holds the most that was left to spend at a turn and
        # state without reaching a sound end; the smallest excess becomes the next bound.
        failed: dict[tuple[int, int], int] = {}
        excess = None
        path = [(0, 0, bound, "", _moves(turns, 0, 0))]
        while path:
            at, state, left, _, moves = path[-1]
            if at == len(turns) and state in COMPLETE:
                return bound - left, "".join(step[3] for step in path)
            for letter, cost, to, then in moves:
                rest = left - cost
                if rest < least[to][then]:
                    excess = min(excess or 1 << 60, least[to][then] - rest)
                elif rest > failed.get((to, then), -1):
                    path.append((to, then, rest, letter, _moves(turns, to, then)))
                    break
            else:
                failed[at, state] = max(left, failed.get((at, state), -1))
                path.pop()
        bound += excess


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def _describe(rows: Iterator[tuple]) -> tuple[dict[str, int], str]:
    """Fault counts of a conversation's turns in order, and their letters for the search."""
    counts = dict.fromkeys(COUNTS, 0)
    seen, letters = set(), []
    first = last = None
    before = ""
    for _, _, turn, role, mark, end, _ in rows:
        if turn is not None and turn != last:
            first = turn if first is None else first
            counts["gaps"] += turn - last - 1 if last is not None else 0
            last = turn
        initial = role[:1]
        fault = "blank" if not end else "duplicate" if mark in seen else "truncated" if end not in ".!?" else None
        seen.add(mark)
        if fault:
            counts[fault] += 1
        counts["illegal"] += bool(letters) and before + initial not in ("su", "ua", "au")
        before = initial
        letter = initial if initial and initial in "sua" else "o"
        letters.append(letter if not fault else letter.upper() if fault == "truncated" else "x")
    return counts, "".join(letters)


def _apply(edits: str, turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or add."""
    state = 0
    for edit in edits:
        role, text = ("", "") if edit == "I" else itemgetter(3, 6)(next(turns))
        if edit == "K":
            state = KEEP[state, role[0]]
            yield role, text
        elif edit != "D":
            state = NEXT[state]
            yield ROLE[state], text


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict[str, int], int, str, Iterator]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    known = lru_cache(1 << 16)(cheapest_repair)  # most conversations are alike in this form
    for conv_id, turns in groupby(rows, itemgetter(0)):
        passes = groupby(turns, itemgetter(1))
        counts, letters = _describe(next(passes)[1])
        cost, edits = (known if len(letters) <= 64 else cheapest_repair)(letters)
        yield conv_id, counts, cost, edits, _apply(edits, next(passes)[1])


def _in_order(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, twice: without their texts, then with them.

    So a task knows the edits before the first text comes by, and holds a few bytes for each turn of
    one conversation, never its texts.
    """
    text, role = F.coalesce(F.col("text").cast("string"), F.lit("")), F.coalesce(F.col("role").cast("string"), F.lit(""))
    seen = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    seen = seen.withColumns({
        "mark": F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text"))),
        "end": F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1),
    })
    passes = F.explode(F.array(F.struct(F.lit(0).alias("pass"), F.lit(None).cast("string").alias("said")),
                               F.struct(F.lit(1).alias("pass"), F.col("text").alias("said"))))
    both = seen.withColumn("_", passes).select("conv_id", "_.pass", "turn", "role", "mark", "end", "_.said")
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "pass", "turn", "role", "mark")


def _run(turns: DataFrame, schema: str, rows_of: Callable) -> DataFrame:
    columns = [field.split() for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind] for _, kind in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            arrays = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * len(kinds), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, [name for name, _ in columns])

        rows: list[tuple] = []
        for repair in _repairs(batches):
            for row in rows_of(*repair):
                rows.append(row)
                if len(rows) >= 2000:
                    yield flush()
        yield flush()

    return _in_order(turns).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all conversations after the cheapest repair: ``conv_id``, ``position`` from 0,
    ``role``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns go by
    ``turn``, null first; ties go by role and then by a checksum of role and text. A null role or text
    counts as empty. Turns with nothing but white space, and turns whose role and text came before, are
    always deleted. A conversation of which nothing is left gives no rows, and so does an empty table.
    """

    def rows(conv_id, counts, cost, edits, kept):
        yield from ((conv_id, position, role, text) for position, (role, text) in enumerate(kept))

    return _run(turns, "conv_id long, position int, role string, text string", rows)


def repair_reports(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` the faults found, the edits of :func:`repaired_turns` and a
    SHA-256 checksum of what they leave, as lines of ``role:text``.

    ``gaps`` counts turn numbers missing between the first and the last. Each turn counts for its first
    fault only: ``blank``, ``duplicate`` or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles do not follow each other in a sound conversation.
    """

    def rows(conv_id, counts, cost, edits, kept):
        digest, between = hashlib.sha256(), ""
        for role, text in kept:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield conv_id, *counts.values(), cost, edits, digest.hexdigest()

    counts = "".join(f"{name} long, " for name in COUNTS)
    return _run(turns, f"conv_id long, {counts}cost long, audit string, repaired_sha256 string", rows)
