"""Enrichment of samples with their site and laboratory methods.

All joins are left outer equi-joins on exact strings: unmatched samples
keep nulls, null keys match nothing, a site listed twice doubles its
samples and a program with many methods repeats each sample once per method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waterline.functions.cleaning import nan_to_null
from waterline.operators.joins import broadcast_derived, broadcast_if_small, broadcast_or_hash, fits_broadcast, join_split, spread
from waterline.schemas import GEO_COLUMNS

SITE_PROGRAM = "SITE_PROGRAM_ID"


def site_attributes(sites: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Site rows ready to join: the site's own program renamed ``SITE_PROGRAM_ID``."""
    if columns is not None:
        sites = sites.select("SITE_ID", *[c for c in columns if c != "SITE_ID"])
    if "PROGRAM_ID" in sites.columns:
        sites = sites.withColumnRenamed("PROGRAM_ID", SITE_PROGRAM)
    return sites


def with_sites(
    samples: DataFrame, sites: DataFrame, columns: list[str] | None = None, hot_sites: list[str] | None = None
) -> DataFrame:
    """Attach site attributes to every sample (left join on ``SITE_ID``).

    Where the sites are too many to broadcast, the samples of each of ``hot_sites`` are
    spread over all shuffle partitions.  This is for streams; in batch jobs adaptive execution splits skewed sites.
    """
    dim = site_attributes(sites, columns)
    if hot_sites and not fits_broadcast(dim):
        parts = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        joined = join_split(samples, dim, "SITE_ID", hot_sites, parts)
    else:
        joined = samples.join(broadcast_or_hash(dim), on="SITE_ID", how="left")
    return joined.select(*samples.columns, *[c for c in dim.columns if c != "SITE_ID"])


def with_geo(samples: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach ``LATDD``, ``LONDD`` and ``SITE_ELEV`` of the sampling site."""
    return with_sites(samples, sites, columns=GEO_COLUMNS)


def with_methods(samples: DataFrame, methods: DataFrame) -> DataFrame:
    """Attach every method of the sample's program (one row per matching method).

    The output is many times the input, so the samples are first dealt evenly
    to several tasks per core.
    """
    tasks = 8 * samples.sparkSession.sparkContext.defaultParallelism
    joined = spread(samples, tasks).join(broadcast_if_small(methods), on="PROGRAM_ID", how="left")
    return joined.select(*samples.columns, *[c for c in methods.columns if c != "PROGRAM_ID"])


def method_counts(methods: DataFrame) -> DataFrame:
    """Number of methods rows per program, repeats included."""
    return methods.where(F.col("PROGRAM_ID").isNotNull()).groupBy("PROGRAM_ID").agg(
        F.count(F.lit(1)).alias("_n_methods")
    )


def with_method_weight(samples: DataFrame, methods: DataFrame, weight: str = "_fan_out") -> DataFrame:
    """Add how many rows each sample would become in the methods join (at least 1).

    Aggregating with this weight gives the same numbers as aggregating the
    joined rows, without multiplying the data by the methods per program.
    """
    counts = broadcast_derived(method_counts(methods), methods)
    joined = samples.join(counts, on="PROGRAM_ID", how="left")
    return joined.withColumn(weight, F.coalesce(F.col("_n_methods"), F.lit(1)).cast("long")).drop("_n_methods")


def coverage(samples: DataFrame, sites: DataFrame, methods: DataFrame) -> DataFrame:
    """One row: all samples, samples matching no site and samples matching no method."""
    site_keys = broadcast_derived(sites.select("SITE_ID").where(F.col("SITE_ID").isNotNull()).distinct(), sites)
    program_keys = broadcast_derived(
        methods.select("PROGRAM_ID").where(F.col("PROGRAM_ID").isNotNull()).distinct(), methods
    )
    flagged = (
        samples.select("SITE_ID", "PROGRAM_ID")
        .join(site_keys.withColumn("_site", F.lit(True)), on="SITE_ID", how="left")
        .join(program_keys.withColumn("_program", F.lit(True)), on="PROGRAM_ID", how="left")
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("_site").isNull()).alias("no_site"),
        F.count_if(F.col("_program").isNull()).alias("no_method"),
    )


def serving_projection(samples: DataFrame) -> DataFrame:
    """Time-series serving layout: one row per sample with a known ingestion time."""
    return samples.where(F.col("ingestion_timestamp").isNotNull()).select(
        F.col("ingestion_timestamp").alias("time"),
        F.col("SITE_ID").alias("site_id"),
        F.col("WATERBODY_TYPE").alias("waterbody_type"),
        nan_to_null(F.col("PH_LAB")).alias("ph"),
        nan_to_null(F.col("SO4_UEQ_L")).alias("sulfate"),
        nan_to_null(F.col("CA_UEQ_L")).alias("calcium"),
        nan_to_null(F.col("ANC_UEQ_L")).alias("anc"),
        F.col("batch_id"),
    )
