"""Long-term questions to the archive: which waters recover, and which changes come from the laboratory.

Both jobs first reduce the archive to sums per year, which Spark combines before
the shuffle; everything after that works on a few rows per site or program.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.functions.timefmt import utc_date, utc_year
from waterline.operators.joins import broadcast_if_small
from waterline.schemas import CHEMISTRY_COLUMNS
from waterline.session import table_path, use_utc
from waterline.sources.archive import read_archive
from waterline.sources.dimensions import read_methods

MISSING_CODE = -9999.0
PLACEHOLDER_DATE = "1900-01-01"
MIN_YEARS = 3
# Name of each chemistry column in the catalogue of laboratory methods.
METHOD_PARAMETERS = {"PH_LAB": "PH_LAB", "SO4_UEQ_L": "SO4", "CA_UEQ_L": "CA", "ANC_UEQ_L": "ANC"}


def _valid(name: str) -> Column:
    value = F.col(name)
    return F.when(~F.isnan(value) & (value != MISSING_CODE), value)


def annual_values(samples: DataFrame, key: str) -> DataFrame:
    """(key, column_name, year, n, total) of the chemistry values of each UTC sampling year.

    Null, NaN and the missing-value code count as no value, and years without values have no row.
    """
    dated = samples.where(F.col("DATE_SMP").isNotNull()).groupBy(key, utc_year(F.col("DATE_SMP")).alias("year"))
    sums = dated.agg(*(F.struct(F.count(_valid(c)).alias("n"), F.sum(_valid(c)).alias("total")).alias(c) for c in CHEMISTRY_COLUMNS))
    long = sums.unpivot([key, "year"], list(CHEMISTRY_COLUMNS), "column_name", "sums")
    return long.select(key, "column_name", "year", "sums.n", "sums.total").where("n > 0")


def site_trends(spark: SparkSession, tables_dir: str, min_years: int = MIN_YEARS) -> DataFrame:
    """Least-squares trend of each site's annual means, to tell which waters recover from acidification."""
    use_utc(spark)
    samples = read_archive(spark, table_path(tables_dir, "measurements")).where(
        F.col("SITE_ID").isNotNull() & (utc_date(F.col("DATE_SMP")) != F.lit(PLACEHOLDER_DATE).cast("date"))
    )
    means = annual_values(samples, "SITE_ID").withColumn("mean", F.col("total") / F.col("n"))
    return means.groupBy("SITE_ID", "column_name").agg(
        F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("mean").alias("mean_value"), F.regr_slope("mean", "year").alias("slope_per_year"),
    ).where(F.col("n_years") >= min_years)


def methods_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemistry values by the laboratory method in force when they were sampled.

    Values without a known method are listed with a null METHOD, so that a
    change of method can be told from a change in the water.
    """
    use_utc(spark)
    values = annual_values(read_archive(spark, table_path(tables_dir, "measurements")), "PROGRAM_ID")
    parameter = F.create_map(*(F.lit(x) for pair in METHOD_PARAMETERS.items() for x in pair))
    methods = broadcast_if_small(
        read_methods(spark, table_path(tables_dir, "methods")).where(F.col("METHOD").isNotNull())
        .select(F.col("PROGRAM_ID").alias("program"), "PARAMETER", "START_YEAR", "END_YEAR", "METHOD")
    )
    year = F.col("year")
    start, end = F.col("START_YEAR").cast("double"), F.col("END_YEAR").cast("double")
    applies = (
        (F.col("PROGRAM_ID") == F.col("program")) & (parameter[F.col("column_name")] == F.col("PARAMETER"))
        & (start.isNull() | F.isnan(start) | (start <= year)) & (end.isNull() | F.isnan(end) | (year <= end))
    )
    traced = values.join(methods, applies, "left").dropDuplicates(["PROGRAM_ID", "column_name", "year", "METHOD"])
    return traced.groupBy("PROGRAM_ID", "column_name", "METHOD").agg(
        F.sum("n").alias("n_values"), (F.sum("total") / F.sum("n")).alias("mean_value"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )


# Equivalent SQL (DuckDB, tables registered as views under their names).

_VALUES_SQL = """(SELECT *, year(DATE_SMP AT TIME ZONE 'UTC')::INTEGER AS year FROM measurements
  UNPIVOT (value FOR column_name IN (PH_LAB, SO4_UEQ_L, CA_UEQ_L, ANC_UEQ_L))
  WHERE DATE_SMP IS NOT NULL AND NOT isnan(value) AND value <> -9999)"""

SITE_TRENDS_SQL = f"""SELECT SITE_ID, column_name, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
  avg(mean) AS mean_value, regr_slope(mean, year) AS slope_per_year
FROM (SELECT SITE_ID, column_name, year, avg(value) AS mean FROM {_VALUES_SQL} v
  WHERE SITE_ID IS NOT NULL AND CAST(DATE_SMP AT TIME ZONE 'UTC' AS DATE) <> DATE '1900-01-01' GROUP BY ALL)
GROUP BY SITE_ID, column_name HAVING count(*) >= 3"""

METHODS_IN_FORCE_SQL = f"""WITH v AS (SELECT row_number() OVER () AS id, * FROM {_VALUES_SQL} r),
traced AS (SELECT DISTINCT v.id, v.PROGRAM_ID, v.column_name, v.year, v.value, m.METHOD
  FROM v LEFT JOIN methods m ON v.PROGRAM_ID = m.PROGRAM_ID AND m.METHOD IS NOT NULL
    AND m.PARAMETER = CASE v.column_name WHEN 'PH_LAB' THEN 'PH_LAB' ELSE split_part(v.column_name, '_', 1) END
    AND (m.START_YEAR IS NULL OR isnan(m.START_YEAR::DOUBLE) OR m.START_YEAR <= v.year)
    AND (m.END_YEAR IS NULL OR isnan(m.END_YEAR::DOUBLE) OR v.year <= m.END_YEAR))
SELECT PROGRAM_ID, column_name, METHOD, count(*) AS n_values, avg(value) AS mean_value,
  min(year) AS first_year, max(year) AS last_year
FROM traced GROUP BY PROGRAM_ID, column_name, METHOD"""
