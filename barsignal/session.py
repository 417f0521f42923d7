"""Session helpers: building a session, the shared work folder and lineage cuts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.barsignal.outputDir"


def build_session(master: str | None = None, app_name: str = "barsignal", **conf: str) -> SparkSession:
    """Create or reuse a session configured for the jobs (UTC clock, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.driver.memory": "8g",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: bar times are read and written as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Without ``spark.checkpoint.dir`` a private folder is made, but only for a local master: on a
    cluster each executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="barsignal-ckpt-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir() or named


def shared_dir(spark: SparkSession) -> str:
    """The stable shared folder: ``spark.checkpoint.dir`` as named (not the per-application
    subfolder Spark creates inside it), so a restarted application finds earlier state."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for written tables, reports and model bundles.

    ``spark.barsignal.outputDir`` wins; otherwise a ``barsignal`` folder beside the checkpoints,
    which on a cluster is the shared folder the cluster names.
    """
    base = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not base:
        base = shared_dir(spark) + "/barsignal-output"
    return "/".join([base.rstrip("/"), *parts])


def folder_key(data_dir: str) -> str:
    """A short stable key naming the outputs derived from one input folder.

    Local paths are made absolute; a URI such as ``s3://bucket/tables`` is taken as it stands, so
    the key does not depend on the folder the application starts in.
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", data_dir):
        where = data_dir.rstrip("/").removeprefix("file://").removeprefix("file:")
    else:
        where = os.path.abspath(data_dir)
    return hashlib.sha1(where.encode()).hexdigest()[:12]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Later steps then neither recompute it nor depend on the executors that made it, and the rows
    keep their values even where ``df`` itself depends on how its input was partitioned.
    """
    path = f"{shared_dir(df.sparkSession)}/barsignal-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
