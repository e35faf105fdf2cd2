"""Session settings and shared work folders.

All times in the monitoring data are UTC, so every job pins the session
time zone to UTC before it builds a plan.  Outputs that a job writes on
its own (metric versions, stream archives and checkpoints) go under the
shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a production session should carry; AQE re-plans shuffles at run
# time, coalesces small partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "waterline", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret and render zone-less times as UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def state_per_core(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started in this block split their state into at most one part per core.

    Meant for small states, such as open hourly windows: every micro-batch writes files for each
    part, however few rows it has.  A query keeps the settings that it starts with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    The SparkContext takes that setting only when it starts; a session that
    set it later gets it applied here, so lineage is always cut to shared
    storage and never to executor-local disks.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/waterline/rdd-checkpoints")
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/waterline/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
