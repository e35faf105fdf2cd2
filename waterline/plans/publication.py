"""Publication that can break off at any point and go on later.

The encoded messages lie in an outbox.  They are sent in portions, and a ledger
keeps the batches whose sending was acknowledged.  A restart sends what the ledger lacks,
unchanged; a portion that was sent but not yet recorded is sent again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.operators.batching import COMPRESSION

LEDGER_SCHEMA = "batch_id int, record_count int, value binary, run int"
PORTION = 100_000
RETRIES = 3

log = logging.getLogger(__name__)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Acknowledged batches with the run that sent them; none before the first."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def _send(part: DataFrame, send: Callable[[DataFrame], None], retries: int) -> None:
    for left in range(retries, -1, -1):
        try:
            return send(part)
        except Exception:
            if not left:
                raise
            log.warning("sending failed, %d tries left", left, exc_info=True)


def publish_pending(
    spark: SparkSession, outbox: str, ledger: str, send: Callable[[DataFrame], None], portion: int = PORTION, retries: int = RETRIES
) -> int:
    """Send all batches of the outbox that the ledger lacks, ``portion`` at a time; return how many these were.

    ``send`` gets the messages of a portion and returns once they are acknowledged, as
    ``batching.publish`` does.  When it still fails after ``retries`` more tries, the job fails.
    """
    messages = spark.read.parquet(outbox)
    done = read_ledger(spark, ledger)
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    acknowledged = done.select("batch_id")
    pending = messages.select("batch_id").join(acknowledged, "batch_id", "left_anti")
    first, last, count = pending.agg(F.min("batch_id"), F.max("batch_id"), F.count("*")).first()
    # Portions of which some batches are acknowledged; only their messages are joined with the ledger.
    number = F.floor((F.col("batch_id") - first) / portion)
    begun = {row[0] for row in acknowledged.where(F.col("batch_id") >= first).select(number).distinct().collect()} if count else ()
    for k, start in enumerate(range(first, last + 1, portion) if count else ()):
        inside = F.col("batch_id").between(start, start + portion - 1)
        part = messages.where(inside)
        if k in begun:
            part = part.join(acknowledged.where(inside), "batch_id", "left_anti")
        _send(part, send, retries)
        part.select("batch_id", "record_count", "value", F.lit(run).alias("run")).write.mode("append").parquet(ledger, compression=COMPRESSION)
    log.info("run %d sent %d batches", run, count)
    return count
