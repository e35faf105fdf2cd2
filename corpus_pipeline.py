"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns a DataFrame:

1. quality: documents that the classifier rejects go.
2. near duplicates: one document of each group of near copies stays.
3. repeated passages: runs of 20 words that an earlier document holds are cut out.
4. mixture: documents come in training order, as often as their source's share asks for.
5. packing: the tokens of each document are placed in sequences of 4,096.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm import mixing, near_duplicates, packing, quality, repeats
from waterline.llm.storage import stored
from waterline.session import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = quality.fit_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    score = "quality_score"
    return quality.score_quality(docs, model, score).filter(F.col(score) >= quality.ACCEPTED_SCORE).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are the first of their group of near copies; those without an id all stay."""
    dropped = near_duplicates.near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those of which nothing is left go."""
    cut = repeats.remove_repeats(docs)
    left = cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, repeated or left out as the mix of sources asks for."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"corpus-stage-{number}")
    return docs
