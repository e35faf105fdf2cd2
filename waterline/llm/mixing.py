"""Mixing documents of several sources into one training order with target weights.

Each source has a weight that changes over the course of training.  The area
under a source's weight is its share of all words; a document stands where the
demand for its source, summed up from the start, reaches the words of that
source ahead of it.  Everything is DataFrame functions and one range sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from waterline.llm.storage import stored
from waterline.session import table_path

# Weight at the start and the end of training, dealt to the sources in turn: one steady, one rising, one
# falling.  On average they weigh 1, 2 and 3.
SCHEDULES = ((1.0, 1.0), (1.0, 3.0), (4.0, 2.0))
MAX_REPEATS = 3
# The running word count of a source is kept by this many slices, so that no task needs a whole source.
SLICES = 1024

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: F.Column) -> F.Column:
    """Words of a text; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sources: DataFrame, schedules, max_repeats: int) -> DataFrame:
    """Adds each source's schedule and the words that the mix wants from it.

    Shares follow the weights, but no source gives more than ``max_repeats``
    times its words; what it can't give is shared among the others.  Filling
    sources in the order in which they run out, the level that the open ones
    reach is highest where filling stops.
    """
    everything = Window.partitionBy(F.lit(1))
    turn = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("unnamed", "name")) - 1
    schedule = lambda i: F.element_at(F.array(*(F.lit(s[i]) for s in schedules)), (F.pmod("turn", F.lit(len(schedules))) + 1).cast("int"))
    weighed = (
        sources.withColumn("turn", turn).withColumns({"early": schedule(0), "late": schedule(1)})
        .withColumn("weight", (F.col("early") + F.col("late")) / 2)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    )
    ahead = Window.partitionBy(F.lit(1)).orderBy(F.col("most") / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(ahead), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - before("most")) / (F.sum("weight").over(everything) - before("weight"))
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
        .select("name", "unnamed", "source_size", "early", "late", "target")
    )


def plan_mix(docs: DataFrame, size: F.Column, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often and when each row of ``docs`` (doc_id, source) is trained on.

    Returns the row itself as ``row``, its ``size``, ``source_size``, the
    source's ``target`` in words and ``positions``: a number from 0 to 1 for each
    time the document is taken, none if it is left out.  Sources are weighed in the
    order of their names' code points, the null source last.

    Rows of a source come in the order of a hash of their id, so reruns agree.
    Documents without words count nothing; a source that has only such
    documents gives each once.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
        F.col("source").isNull().alias("unnamed"),
        size.cast("long").alias("size"),
        F.xxhash64("doc_id").alias("ticket"),
        F.col("doc_id").alias("id"),
    ).withColumn("slice", F.pmod("ticket", F.lit(SLICES)))
    slices = rows.groupBy("name", "unnamed", "slice").agg(F.sum("size").alias("words"))
    of_source = Window.partitionBy("name", "unnamed")
    slices = stored(
        slices.withColumn("source_size", F.sum("words").over(of_source)).withColumn(
            "ahead", F.sum("words").over(of_source.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
        ),
        "mixing-slices",
    )
    targets = _targets(slices.select("name", "unnamed", "source_size").distinct(), schedules, max_repeats)
    slices = slices.drop("words", "source_size").join(targets, ["name", "unnamed"])
    in_slice = Window.partitionBy("name", "unnamed", "slice").orderBy("ticket", "id", "size").rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = F.col("source_size") > 0
    rounds = F.when(filled, F.floor(F.try_divide("target", "source_size"))).otherwise(1)
    rest = F.col("target") - F.col("rounds") * F.col("source_size")
    middle = F.col("before") + F.col("size") / 2
    # Demand is the area under the weight: early * t + (late - early) * t^2 / 2; solved for t.
    share = "least(1D, coalesce(try_divide((x - 1) * source_size + before + size / 2, target), 0D)) * (early + late)"
    when = f"coalesce(try_divide({share}, early + sqrt(early * early + (late - early) * {share})), 0D)"
    return (
        rows.join(slices, ["name", "unnamed", "slice"])
        .withColumn("before", F.col("ahead") + F.sum("size").over(in_slice) - F.col("size"))
        .withColumn("rounds", F.least(rounds, F.lit(max_repeats)))
        .withColumn("times", F.least(F.col("rounds") + F.when(filled & (middle < rest), 1).otherwise(0), F.lit(max_repeats)).cast("int"))
        .withColumn("positions", F.expr(f"if(times > 0, transform(sequence(1, times), x -> {when}), cast(array() as array<double>))"))
        .select("row", "size", "source_size", "target", "positions")
    )


def mix(docs: DataFrame, schedules=SCHEDULES, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` (doc_id, text, source) in training order, each row as often as the mix takes it."""
    planned = plan_mix(docs, word_count(F.col("text")), schedules, max_repeats)
    return planned.select("row", F.explode("positions").alias("position")).orderBy("position", "row.doc_id").select("row.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, in the order of first use."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("words")), "mixing-sizes")
    return plan_mix(sizes, F.col("words")).select(
        F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("positions")).alias("taken"), F.array_min("positions").alias("first_position"),
    ).orderBy("first_position", "doc_id")
