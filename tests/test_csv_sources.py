"""CSV sources: per-symbol bar files and a weights file, written by the test."""

import os
import tempfile

import pytest

from barsignal.sources.bars import clean_bars, read_bar_files
from barsignal.sources.weights import normalise_weights, read_weights_file


def test_bar_files_take_symbol_from_name(spark):
    folder = tempfile.mkdtemp(prefix="bars-csv-")
    # Made-up bar files for two symbols and another interval.
    with open(os.path.join(folder, "AAA_1h.csv"), "w") as f:
        f.write("timestamp,open,high,low,close,volume\n2026-03-02 15:30:00,1,2,0.5,1.5,100\n2026-03-02T16:30:00Z,1.5,2,1,1.8,200\n")
    with open(os.path.join(folder, "BBB_1h.csv"), "w") as f:
        f.write("timestamp,open,high,low,close,volume\n2026-03-02 15:30:00,9,11,8,10,5\nbad time,9,11,8,x,5\n")
    with open(os.path.join(folder, "CCC_5m.csv"), "w") as f:
        f.write("timestamp,open,high,low,close,volume\n2026-03-02 15:30:00,1,2,0.5,1.5,100\n")
    rows = read_bar_files(spark, folder, "1h").orderBy("symbol", "timestamp").collect()
    assert [(r["symbol"], r["interval"]) for r in rows] == [("AAA", "1h")] * 2 + [("BBB", "1h")] * 2
    bbb = [r for r in rows if r["symbol"] == "BBB"]
    assert any(r["close"] == 10.0 and r["open"] == 9.0 and r["volume"] == 5.0 for r in bbb)
    assert any(r["close"] is None and r["timestamp"] is None for r in bbb)
    assert clean_bars(read_bar_files(spark, folder, "1h")).count() == 3


def test_bar_file_with_other_header_fails_loudly(spark):
    folder = tempfile.mkdtemp(prefix="bars-csv-")
    # Made-up files whose headers disagree on the column order.
    with open(os.path.join(folder, "AAA_1h.csv"), "w") as f:
        f.write("timestamp,open,high,low,close,volume\n2026-03-02 15:30:00,1,2,0.5,1.5,100\n")
    with open(os.path.join(folder, "BBB_1h.csv"), "w") as f:
        f.write("close,volume,timestamp,open,high,low\n10,5,2026-03-02 15:30:00,9,11,8\n")
    with pytest.raises(Exception):
        read_bar_files(spark, folder, "1h").collect()


def test_weights_file_keeps_file_order(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="weights-csv-"), "weights.csv")
    # Made-up weights file with a repeated, padded symbol and a missing weight.
    with open(path, "w") as f:
        f.write("symbol,weight\nzzz,0.5\n aaa ,0.25\nZZZ,0.25\nqqq,\n")
    w = read_weights_file(spark, path).orderBy("line_no").collect()
    assert [r["line_no"] for r in w] == [1, 2, 3, 4]
    norm = {r["symbol"]: (r["first_line"], r["weight"]) for r in normalise_weights(read_weights_file(spark, path)).collect()}
    assert norm == {"ZZZ": (1, 0.75), "AAA": (2, 0.25), "QQQ": (4, 0.0)}
