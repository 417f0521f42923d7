"""Request validation and holdings extraction against plain-Python re-implementations."""

import datetime as dt
import json
import os
from html.parser import HTMLParser

import pytest

from barsignal.params import DEFAULT_HOLDINGS
from barsignal.sources.holdings import parse_holdings, weights_per_page
from barsignal.sources.requests import validate_bar_requests

FIELDS = ("open", "high", "low", "close", "volume")


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def brute_force(bodies):
    bars, quarantine = [], []
    for rid, body in bodies:
        if body is None or body.strip() == "":
            quarantine.append((rid, "empty"))
            continue
        try:
            j = json.loads(body)
        except ValueError:
            quarantine.append((rid, "not_json"))
            continue
        if not isinstance(j, dict) or not isinstance(j.get("symbol"), str) or not isinstance(j.get("bars"), list):
            quarantine.append((rid, "no_bars"))
            continue
        if not all(isinstance(b, dict) and all(_num(b.get(f)) for f in FIELDS) for b in j["bars"]):
            quarantine.append((rid, "bad_bar"))
            continue
        interval = j.get("interval") if isinstance(j.get("interval"), str) else "1h"
        for pos, b in enumerate(j["bars"]):
            bars.append((rid, pos, j["symbol"].strip().upper(), interval, _ts(b.get("timestamp")),
                         *[float(b[f]) for f in FIELDS]))
    return bars, quarantine


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_bar_request_validation_matches_python(spark, data_root, scale):
    path = os.path.join(data_root, scale, "bar_requests.parquet")
    requests = spark.read.parquet(path)
    bars, quarantine = validate_bar_requests(requests)
    exp_bars, exp_q = brute_force([(r["request_id"], r["body"]) for r in requests.collect()])
    got_q = sorted((r[0], r[1]) for r in quarantine.collect())
    assert got_q == sorted(exp_q)
    got = sorted(tuple(r) for r in bars.collect())
    assert [g[:4] for g in got] == [e[:4] for e in sorted(exp_bars, key=lambda x: (x[0], x[1]))]
    for g, e in zip(got, sorted(exp_bars, key=lambda x: (x[0], x[1]))):
        assert g[4] == e[4], (g, e)
        assert g[5:] == e[5:]


def test_made_up_request_bodies(spark):
    # Request bodies made up for the test, one per rule.
    bodies = [
        (1, None), (2, "   "), (3, '{"symbol": "AB", "bars": [{"open": 1'), (4, '{"open": 1, "high": 2}'),
        (5, '{"symbol": 7, "bars": []}'), (6, '{"symbol": " ab\\t", "bars": []}'),
        (7, '{"symbol": "ab", "bars": [{"open": 1, "high": 2, "low": 0.5, "close": "1.5", "volume": 3}]}'),
        (8, '{"symbol": "ab", "interval": "5m", "bars": [{"timestamp": "2026-10-27T10:30:00-04:00", "open": 1, '
            '"high": 2, "low": 0.5, "close": 1.5, "volume": 3}, {"open": 1, "high": 2, "low": 0.5, "close": 1.5, "volume": 3}]}'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    bars, quarantine = validate_bar_requests(df)
    assert dict(quarantine.collect()) == {1: "empty", 2: "empty", 3: "not_json", 4: "no_bars", 5: "no_bars", 7: "bad_bar"}
    rows = bars.orderBy("request_id", "position").collect()
    assert [(r["request_id"], r["position"], r["symbol"], r["interval"]) for r in rows] == [(8, 0, "AB", "5m"), (8, 1, "AB", "5m")]
    assert rows[0]["ts"] == dt.datetime(2026, 10, 27, 14, 30) and rows[1]["ts"] is None


class _FirstTable(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth_skip = 0
        self.tables = 0
        self.in_table = False
        self.rows = []
        self.cell = None
        self.row = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.depth_skip += 1
        elif tag == "table" and self.tables == 0 and not self.depth_skip:
            self.in_table = True
        elif self.in_table and tag == "tr":
            self.row = []
        elif self.in_table and tag in ("td", "th") and self.row is not None:
            self.cell = [tag, ""]

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.depth_skip -= 1
        elif tag == "table" and self.in_table:
            self.in_table = False
            self.tables = 1
        elif self.in_table and tag in ("td", "th") and self.cell is not None:
            self.row.append((self.cell[0], " ".join(self.cell[1].split())))
            self.cell = None
        elif self.in_table and tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None and not self.depth_skip:
            self.cell[1] += data


def python_holdings(page_id, status, body):
    if status != 200 or body is None:
        return None
    p = _FirstTable()
    p.feed(body)
    if not p.rows:
        return None
    head = p.rows[0]
    if not head or any(k != "th" for k, _ in head):
        return None
    names = [t for _, t in head]
    if "Symbol" not in names or "Weight" not in names:
        return None
    si, wi = names.index("Symbol"), names.index("Weight")
    out = []
    for row in p.rows[1:]:
        if not any(k == "td" for k, _ in row):
            continue
        cells = [t for _, t in row]
        try:
            w = float("".join(cells[wi].replace("%", "").split()))
        except (ValueError, IndexError):
            return None
        out.append((page_id, len(out) + 1, cells[si].strip(), w / 100.0))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_holdings_extract_matches_python(spark, data_root, scale):
    pages = spark.read.parquet(os.path.join(data_root, scale, "holdings_pages.parquet"))
    got = sorted(tuple(r) for r in parse_holdings(pages).collect())
    exp = []
    for r in pages.collect():
        rows = python_holdings(r["page_id"], r["status"], r["html"])
        if rows:
            exp.extend(rows)
    exp = sorted(exp)
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert g[:3] == e[:3]
        assert abs(g[3] - e[3]) < 1e-12


def test_made_up_pages_and_fallback(spark):
    # Holdings pages made up for the test.
    good = ("<html><script>var t='<table><tr><th>Symbol</th></tr></table>';</script><table><thead><tr><th>#</th>"
            "<th> Symbol </th><th>Weight</th></tr></thead><tbody><tr><td>1</td><td>AT&amp;T</td><td>60%</td></tr>"
            "<tr><td>2</td><td>xyz</td><td> 40 </td></tr></tbody></table></html>")
    lower = good.replace("Symbol", "symbol")
    junk = good.replace("40", "n/a")
    pages = spark.createDataFrame(
        [(1, 200, good), (2, 200, lower), (3, 200, junk), (4, 500, good), (5, 200, None), (6, 200, "<p>no table</p>")],
        "page_id long, status int, html string",
    )
    parsed = parse_holdings(pages).orderBy("page_id", "position").collect()
    assert [(r[0], r[1], r[2], round(r[3], 6)) for r in parsed] == [(1, 1, "AT&T", 0.6), (1, 2, "xyz", 0.4)]
    per_page = weights_per_page(pages).toPandas()
    assert set(per_page[per_page["source"] == "page"]["page_id"]) == {1}
    fb = per_page[per_page["page_id"] == 2].sort_values("position")
    assert list(fb["symbol"]) == [s for s, _ in DEFAULT_HOLDINGS]
    assert abs(fb["weight"].iloc[0] - 0.176471) < 1e-6 and abs(fb["weight"].iloc[-1] - 0.044118) < 1e-6
    assert abs(per_page.groupby("page_id")["weight"].sum() - 1.0).max() < 1e-12
