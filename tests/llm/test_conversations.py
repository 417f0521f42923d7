"""Prefix trees and repairs of conversations against plain versions, on turns made up for these tests."""

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from barsignal.llm import conversation_repair as repair
from barsignal.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, words string, part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def mark(role, text):
    return hashlib.md5(f"{len(role)}:{role}:{text}".encode()).hexdigest()


def in_order(rows):
    """Turns of each conversation by turn (null first), role and checksum, nulls as empty text."""
    out = {}
    for conv_id, turn, role, text, *_ in rows:
        out.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", mark(role or "", text or ""), text or ""))
    return {conv_id: [(role, text) for _, _, role, _, text in sorted(turns)] for conv_id, turns in out.items()}


@pytest.fixture(scope="module")
def rows():
    """Made-up turns: common beginnings, a large group of copies, nulls, repeated and very long rows."""
    rng = random.Random(5)
    out = []
    for conv_id in range(300):
        alike = conv_id % 3 == 0
        for turn in range(4 if alike else rng.randint(1, 6)):
            text = f"part {turn}." if alike else rng.choice(["yes.", "no", "", " \n", "one two three!", None])
            out.append((conv_id, turn, ("user", "assistant")[turn % 2] if alike else rng.choice(["system", "user", "assistant", None, "tool"]), text, "x", 1))
    out += [(500, t, ("user", "assistant")[t % 2], f"turn {t % 700}.", "x", 1) for t in range(1500)]
    out += [(501, None, "system", "rules.", "x", 1), (501, None, "system", "rules.", "x", 1), (501, 2, "user", "w " * 50_000, "x", 1), (501, 9, "user", None, "x", 1)]
    return out


def plain_trie(conversations):
    members, children = {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[child] for child in below) or 1
        words = len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below)
        if node:
            children.setdefault(node[:-1], []).append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), above, len(members[node]), len(below), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1 << 14, 17])
def test_trie_equals_plain_version(spark, rows, block, monkeypatch):
    """Whatever the size of the runs, also where one group of copies goes beyond many of them."""
    monkeypatch.setattr(trie, "BLOCK_ROWS", block)
    some = [row for row in rows if row[0] != 500 or row[1] < 40]
    lists = trie.turn_lists(spark.createDataFrame(some, TURNS).repartition(5))
    nobody = spark.createDataFrame([(900, [])], lists.schema)
    found = [tuple(row) for row in trie.prefix_trie(lists.union(nobody)).collect()]
    assert sorted(found, key=str) == plain_trie(in_order(some) | {900: []})


def test_trie_of_nothing(spark):
    assert trie.prefix_trie(trie.turn_lists(spark.createDataFrame([], TURNS))).count() == 0


def cheapest(turns):
    """The least cost, then the least letters, of all edits, by trying them in that order."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        turn = turns[at : at + 1]
        steps = [(cost + 3, edits + "I", at, roles + role) for role in "ua"]
        if turn:
            steps.append((cost + 4, edits + "D", at + 1, roles))
        if turn and turn != "x":
            cut = 3 * turn.isupper()
            steps.append((cost + cut, edits + "K", at + 1, roles + turn.lower()))
            steps += [(cost + 3 + cut, edits + "R", at + 1, roles + role) for role in "ua"]
        for step in steps:
            if re.fullmatch("s?(ua)*u?", step[3]):
                heapq.heappush(heap, step)


def test_repairs_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(300):
        turns = "".join(rng.choice("suaSUAoxuaua") for _ in range(rng.randint(0, 6)))
        assert repair.cheapest_repair(turns) == cheapest(turns), turns


def test_reports_and_repaired_turns_agree(spark, rows):
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    reports = {row.conv_id: row for row in repair.repair_reports(turns).collect()}
    assert set(reports) == {row[0] for row in rows}
    repaired = {}
    for row in repair.repaired_turns(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(row.conv_id, []).append(row)
    original = in_order(rows)
    for conv_id, report in reports.items():
        kept = repaired.get(conv_id, [])
        assert [row.position for row in kept] == list(range(len(kept)))
        assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in kept))
        lines = "\n".join(f"{row.role}:{row.text}" for row in kept)
        assert report.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        texts = iter(original[conv_id])
        said = [("" if edit == "I" else next(texts)[1], edit) for edit in report.audit]
        assert [text for text, edit in said if edit != "D"] == [row.text for row in kept]
    assert (reports[0].cost, reports[0].audit, reports[0].illegal) == (0, "KKKK", 0)
    odd = reports[501]
    assert (odd.gaps, odd.blank, odd.duplicate, odd.truncated, odd.illegal) == (6, 1, 1, 1, 2)
    assert reports[500].duplicate == 800 and reports[500].cost == 3200


def test_repair_of_nothing(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert repair.repair_reports(nothing).count() == 0 and repair.repaired_turns(nothing).count() == 0
