"""A quality classifier for documents: boosted trees over text statistics, learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waterline.llm.boosting import Trees, fit
from waterline.llm.statistics import FEATURES, features
from waterline.llm.text import pieces
from waterline.session import table_path

# The classifier is fitted on at most this many labelled documents, picked by a hash of their ids.
TRAINING_ROWS = 20_000
ACCEPTED_SCORE = 0.3
# One in so many labelled documents is left out of the fit, to measure the classifier on.
HOLD_OUT = 5


def held_out() -> F.Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HOLD_OUT)) == 0


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        rows = features(batch.column("text"))
        offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
        values = pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1)))
        yield pa.RecordBatch.from_arrays([batch.column("label"), values], ["label", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``labels`` (doc_id, quality 0 or 1) of documents that aren't held out.

    Only a sample of at most ``rows`` labels is used, so the join broadcasts
    a bounded table and a bounded table of statistics reaches the Spark driver.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1) & ~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
    known = texts.select("label", "text").mapInArrow(_features, "label double, features array<float>").limit(2 * rows).toArrow()
    label = known.column("label").to_numpy()
    x = known.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    order = np.lexsort([*x.T, label])  # the same model whatever order the rows arrive in
    return fit(x[order], label[order])


def score_quality(docs: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """``docs`` with the probability that a document is good; a null or empty text gets a score too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            score = model.score(features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, column])

    docs = docs.drop(column).withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document and whether that is enough to keep it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted")
    )
