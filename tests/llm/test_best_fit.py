"""Whole-document packing, on texts made up for these tests."""

import os
import random

import numpy as np
import pytest

from barsignal.llm import best_fit, packing

DOCS = "doc_id long, text string, length string, group int"


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_every_token_lies_in_one_place(spark, ranks):
    tokenizers = pytest.importorskip("tokenizers")
    rng = random.Random(2)
    texts = {i: " ".join(rng.choice(["tree", "déjà", "日本", "x1", "\n\n"]) for _ in range(rng.randint(0, 400))) for i in range(300)}
    texts |= {400: None, 401: "", 402: "word " * 20_000, 403: "a <|endoftext|> b", 404: texts[3], 405: " a" * 1023, 406: " a" * 1024}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], DOCS).repartition(3)
    pieces = best_fit.token_pieces(docs, ranks)
    placed = best_fit.pack_pieces(pieces, groups=3).toPandas()

    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, found in placed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(found.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        assert found.piece.tolist() == list(range(len(found)))
        assert found.start.tolist() == [0, *np.cumsum(found.length)[:-1]]
        assert len(found) == 1 if len(ids) <= 1024 else (found.length[1:] == 1024).all()
    assert set(placed.doc_id) == set(texts)
    assert len(placed[placed.doc_id == 405]) == 1 and placed[placed.doc_id == 406].sort_values("piece").length.tolist() == [1, 1024]

    in_order = placed.sort_values(["sequence_id", "offset"])
    filled = in_order.groupby("sequence_id").length
    assert (in_order.offset == filled.cumsum() - in_order.length).all()
    assert filled.sum().max() <= 1024
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 1024) + 2 * 3


def test_gaps_that_are_common_are_filled_first():
    # After 70, 70 and 75 the gaps are 30, 30 and 25. The 20 splits one of the two equal gaps, although
    # the single gap of 25 is the tighter fit.
    sequence, offset = best_fit.place(np.array([75, 70, 70, 20]), 100)
    assert sequence.tolist()[:3] == [0, 1, 2] and sequence[3] in (1, 2) and offset.tolist() == [0, 0, 0, 70]
    few, _ = best_fit.place(np.sort(np.random.default_rng(0).integers(1, 600, 3000))[::-1], 1024)
    total = np.random.default_rng(0).integers(1, 600, 3000).sum()
    assert few.max() + 1 <= -(-total // 1024) * 1.005


def test_no_documents_no_sequences(spark, ranks):
    nothing = spark.createDataFrame([], DOCS)
    assert best_fit.group_count(nothing) == 1
    assert best_fit.pack_pieces(best_fit.token_pieces(nothing, ranks), 1).count() == 0
