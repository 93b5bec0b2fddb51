"""Spark session settings the jobs rely on.

All jobs keep the session time zone at UTC and apply the report zone
explicitly, so that formatted local times and calendar bounds never depend
on where the session happens to run.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that matter at scale: adaptive execution re-plans joins and
# coalesces shuffle partitions at run time and splits skewed join partitions;
# Parquet times are written as microsecond instants rather than legacy INT96.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "worklog", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; local calendars are applied per column.

    Also let JSON objects repeat a key, the last value counting, as the tools do
    whose output the jobs parse.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.outputTimestampType", "INT96") != "TIMESTAMP_MICROS":
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage write there.  On a cluster the setting is
    required: a folder that only one machine sees would not survive the loss
    of an executor.  A single-machine session (``local`` master) without the
    setting gets a fresh folder of its own.
    """
    value = spark.sparkContext.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
        if not value and spark.sparkContext.master.startswith("local"):
            value = tempfile.mkdtemp(prefix="worklog-checkpoints-")
        if value:
            spark.sparkContext.setCheckpointDir(value)
            value = spark.sparkContext.getCheckpointDir() or value
    if not value:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return value


__all__ = ["RECOMMENDED_CONF", "build_session", "checkpoint_dir", "use_utc"]
