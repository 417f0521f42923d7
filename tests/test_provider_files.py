"""Bar files with headers of every style, made up for these tests."""

import pytest

from barsignal.plans.market import provider_file_ingest
from barsignal.sources.provider_files import NoFileLoadedError

PLAIN = "timestamp,open,high,low,close,volume,ingested at\n2024-01-02 15:30:00,1,3,0.5,2,100,2024-01-02 17:00:00\n"
FILES = {
    "AAA_1h.csv": PLAIN + "2024-01-02 15:30:00,1,3,0.5,2.5,100,2024-01-03 17:00:00\n2024-01-02 05:00:00,1,3,1,2,9,\n",
    "BBB_1h.csv": " Volume ,Adj Close,Low,High,Open,Datetime\n100,2,0.5,3,1,2024-01-02 15:30:00\nn/a,2,0.5,3,1,2024-01-02 16:30:00\n",
    "LOW_5m.csv": "Close,Adj Close,High,Low,Open,Volume,Date\nLOW,LOW,LOW,LOW,LOW,LOW,\n2,9,3,0.5,1,100,2024-01-02T10:30:00-05:00\n\n",
    "C_C_1h.csv": "\"('Open', 'C_C')\",\"('High', 'C_C')\",\"('Low', 'C_C')\",\"('Close', 'C_C')\",\"('Volume', 'C_C')\",Date\r\n1,3,0.5,2,100,2024-01-02 15:30:00\r\n",
    "DDD_1h.csv": "Date,Open,High,Low,Close\n2024-01-02 15:30:00,1,2,1,2\n",
    "notes.csv": PLAIN,
    "EMPTY_1h.csv": "",
}


def written(folder, names):
    for name in names:
        (folder / name).write_text(FILES[name])
    return str(folder)


def test_every_header_style_gives_the_same_bar(spark, tmp_path):
    out = str(tmp_path / "out")
    bars = provider_file_ingest(spark, written(tmp_path, FILES), out)
    found = {(r.symbol, r.interval): (str(r.timestamp), r.open, r.high, r.low, r.close, r.volume) for r in bars.collect()}
    same = ("2024-01-02 15:30:00", 1.0, 3.0, 0.5, 2.0, 100.0)
    assert found == {("AAA", "1h"): (*same[:4], 2.5, 100.0), ("BBB", "1h"): same, ("LOW", "5m"): same, ("C_C", "1h"): same}
    assert spark.read.parquet(out).count() == 4
    report = {r.file: (r.status, r.missing) for r in spark.read.json(f"{out}_files").collect()}
    assert report["DDD_1h.csv"] == ("set aside", ["volume"])
    assert report["notes.csv"] == ("set aside", ["symbol", "interval"])
    assert report["AAA_1h.csv"] == ("loaded", [])
    totals = spark.read.json(f"{out}_summary").first()
    assert totals.loaded == 4 and totals.total in (6, 7)


def test_fails_when_no_file_loads(spark, tmp_path):
    with pytest.raises(NoFileLoadedError, match="volume"):
        provider_file_ingest(spark, written(tmp_path, ["DDD_1h.csv"]), str(tmp_path / "out"))
