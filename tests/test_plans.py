"""Physical plans: the feature path stays in the JVM, windows are partitioned, filters reach the
Parquet scan and only needed columns are read."""

import re

from barsignal.plans import market


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_path_has_no_python_and_partitioned_windows(spark, sf001):
    plan = _plan(market.labelled_dataset(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # Window [exprs], [partition keys], [order] - the partition list must not be empty.
            assert ", [], [" not in line, line


def test_interval_filter_reaches_scan(spark, sf001):
    plan = _plan(market.labelled_dataset(spark, sf001))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l]
    assert scans and all(re.search(r"PushedFilters: \[[^\]]*EqualTo\(interval,1h\)", l) for l in scans)


def test_next_bar_time_reads_only_key_columns(spark, sf001):
    plan = _plan(market.next_bar_time(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(n.split(":")[0] for n in schema.split(",")) == {"symbol", "interval", "timestamp"}
