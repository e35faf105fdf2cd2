"""Profiling jobs over the sample, site and method tables.

Each job takes a session and the folder holding the Parquet tables and
returns a small long-format DataFrame: a table the analyst can chart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.functions.cleaning import nan_to_null
from waterline.operators import profiling
from waterline.operators.enrich import with_geo
from waterline.schemas import CHEMISTRY_COLUMNS, GROUP_KEY
from waterline.session import new_run_dir, table_path, use_utc
from waterline.sources.archive import read_archive
from waterline.sources.dimensions import read_methods, read_sites


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_archive(spark, table_path(tables_dir, "measurements"))


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    use_utc(spark)
    return {
        "measurements": spark.read.parquet(table_path(tables_dir, "measurements")),
        "site_info": read_sites(spark, table_path(tables_dir, "site_info")),
        "methods": read_methods(spark, table_path(tables_dir, "methods")),
    }


def _chemistry_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    samples = _samples(spark, tables_dir).where(F.col(GROUP_KEY).isNotNull())
    return profiling.long_values(samples, CHEMISTRY_COLUMNS, keys=[GROUP_KEY])


def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the sample, site and method tables."""
    return profiling.table_shapes(_tables(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked missing-value shares of every column with some missing values."""
    return profiling.missing_values(_tables(spark, tables_dir))


def cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sites and programs in the archive."""
    return profiling.cardinalities(_samples(spark, tables_dir))


def waterbody_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct waterbody type values, null included."""
    return profiling.distinct_values(_samples(spark, tables_dir), GROUP_KEY)


def samples_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples per calendar year of sampling date."""
    return profiling.samples_per_year(_samples(spark, tables_dir))


def annual_ph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean laboratory pH per calendar year of sampling date."""
    return profiling.annual_mean(_samples(spark, tables_dir), "PH_LAB", alias="avg_ph")


def _geo_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = read_sites(spark, table_path(tables_dir, "site_info"))
    return with_geo(_samples(spark, tables_dir).select("SITE_ID", "PH_LAB"), sites)


def elevation_histogram(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Histogram of site elevation over all samples (so it counts samples, not sites)."""
    values = profiling.long_values(_geo_samples(spark, tables_dir), ["SITE_ELEV"])
    return profiling.histograms(values, bins).drop("column_name")


def elevation_ph_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elevation and pH of every sample having both, for a scatter plot."""
    joined = _geo_samples(spark, tables_dir).select(
        nan_to_null(F.col("SITE_ELEV")).alias("SITE_ELEV"), nan_to_null(F.col("PH_LAB")).alias("PH_LAB")
    )
    return joined.dropna()


def chemistry_histograms(spark: SparkSession, tables_dir: str, bins: int = 30) -> DataFrame:
    """Histograms of the four chemistry columns, each over its own range."""
    return profiling.histograms(profiling.long_values(_samples(spark, tables_dir), CHEMISTRY_COLUMNS), bins)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the four chemistry columns."""
    return profiling.correlation_matrix(_samples(spark, tables_dir), CHEMISTRY_COLUMNS)


def box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact box-plot statistics of each chemistry column per waterbody type."""
    work = new_run_dir(spark, "box_statistics")
    return profiling.box_statistics(_chemistry_by_type(spark, tables_dir), [GROUP_KEY, "column_name"], work)


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chemistry values outside the whiskers of their waterbody type."""
    values = _chemistry_by_type(spark, tables_dir)
    keys = [GROUP_KEY, "column_name"]
    stats = profiling.box_statistics(values, keys, new_run_dir(spark, "box_outliers"))
    return profiling.box_outliers(values, stats, keys)


def approx_box_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of each chemistry column per waterbody type."""
    return profiling.approx_box_statistics(_chemistry_by_type(spark, tables_dir), [GROUP_KEY, "column_name"])


def profiling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All profiles as one long table: ``section``, ``subject``, ``metric``, ``value``."""

    def rows(df: DataFrame, section: str, subject, metrics: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            subject.cast("string").alias("subject"),
            F.inline(F.array(*[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
            ])),
        )

    parts = [
        rows(table_shapes(spark, tables_dir), "table_shapes", F.col("table_name"), ["n_rows", "n_columns"]),
        rows(missing_values(spark, tables_dir), "missing_values",
             F.concat_ws(".", "table_name", "column_name"), ["missing_pct", "rank"]),
        rows(cardinalities(spark, tables_dir), "cardinalities", F.lit("measurements"),
             ["distinct_sites", "distinct_programs"]),
        rows(samples_per_year(spark, tables_dir), "samples_per_year", F.col("year"), ["sample_count"]),
        rows(annual_ph(spark, tables_dir), "annual_ph", F.col("year"), ["avg_ph"]),
        rows(elevation_histogram(spark, tables_dir), "elevation_histogram", F.col("bin"),
             ["bin_start", "bin_end", "count"]),
        rows(chemistry_histograms(spark, tables_dir), "chemistry_histograms",
             F.concat_ws(":", "column_name", "bin"), ["bin_start", "bin_end", "count"]),
        rows(correlation_matrix(spark, tables_dir), "correlation_matrix",
             F.concat_ws(":", "column_a", "column_b"), ["corr"]),
        rows(box_statistics(spark, tables_dir), "box_statistics",
             F.concat_ws(":", GROUP_KEY, "column_name"),
             ["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# Equivalent SQL (DuckDB, tables registered as views under their names).

def _columns_sql(table: str) -> str:
    return f"(SELECT count(*) FROM (DESCRIBE SELECT * FROM {table}))::INTEGER"


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, {_columns_sql(t)} AS n_columns FROM {t}"
    for t in ["measurements", "site_info", "methods"]
)

# Stored columns of the three tables, with whether each is a double.
_TABLE_COLUMNS = {
    "measurements": [
        ("SITE_ID", False), ("PROGRAM_ID", False), ("DATE_SMP", False), ("SAMPLE_LOCATION", False),
        ("SAMPLE_TYPE", False), ("WATERBODY_TYPE", False), ("PH_LAB", True), ("SO4_UEQ_L", True),
        ("CA_UEQ_L", True), ("ANC_UEQ_L", True), ("ingestion_timestamp", False), ("batch_id", False),
    ],
    "site_info": [
        ("SITE_ID", False), ("PROGRAM_ID", False), ("LATDD", True), ("LONDD", True), ("LATDD_CENTROID", True),
        ("LONDD_CENTROID", True), ("SITE_NAME", False), ("COMID", False), ("FEATUREID", False),
        ("COUNTY", False), ("STATE", False), ("ECOREGION_I", False), ("ECOREGION_III", False),
        ("ECONAME_I", False), ("LAKE_DEPTH_MAX", True), ("LAKE_DEPTH_MEAN", True), ("LAKE_AREA_HA", True),
        ("SITE_ELEV", True),
    ],
    "methods": [
        ("PROGRAM_ID", False), ("PARAMETER", False), ("START_YEAR", False), ("END_YEAR", True),
        ("METHOD", False), ("METHOD_DESCRIPTION", False),
    ],
}


def _missing_sql() -> str:
    parts = []
    for table, cols in _TABLE_COLUMNS.items():
        for col, is_double in cols:
            cond = f'"{col}" IS NULL' + (f' OR isnan("{col}")' if is_double else "")
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                f"round_even(100.0 * count(*) FILTER (WHERE {cond}) / count(*), 2) AS missing_pct FROM {table}"
            )
    body = "\nUNION ALL\n".join(parts)
    return f"""SELECT table_name, column_name, missing_pct,
  (row_number() OVER (PARTITION BY table_name ORDER BY missing_pct DESC, column_name))::INTEGER AS rank
FROM ({body}) s WHERE missing_pct > 0"""


MISSING_VALUES_SQL = _missing_sql()

CARDINALITIES_SQL = """SELECT count(DISTINCT SITE_ID) AS distinct_sites, count(DISTINCT PROGRAM_ID) AS distinct_programs
FROM measurements"""

WATERBODY_TYPES_SQL = "SELECT DISTINCT WATERBODY_TYPE FROM measurements"

SAMPLES_PER_YEAR_SQL = """SELECT year(DATE_SMP AT TIME ZONE 'UTC')::INTEGER AS year, count(*) AS sample_count
FROM measurements WHERE DATE_SMP IS NOT NULL GROUP BY 1 ORDER BY 1"""

ANNUAL_PH_SQL = """SELECT year(DATE_SMP AT TIME ZONE 'UTC')::INTEGER AS year,
  avg(CASE WHEN isnan(PH_LAB) THEN NULL ELSE PH_LAB END) AS avg_ph
FROM measurements WHERE DATE_SMP IS NOT NULL GROUP BY 1 ORDER BY 1"""


def _histogram_sql(values: str, bins: int = 30) -> str:
    """Histogram over ``values`` (rows of ``column_name``, ``x``), bins stated by their edges."""
    return f"""WITH v AS ({values}),
r AS (SELECT column_name,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
        CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v GROUP BY column_name),
b AS (SELECT column_name, i, lo, hi, i * ((hi - lo) / {bins}) + lo AS e0,
        CASE WHEN i = {bins - 1} THEN hi ELSE (i + 1) * ((hi - lo) / {bins}) + lo END AS e1
      FROM r, range({bins}) t(i))
SELECT b.column_name, b.i::INTEGER AS bin, b.e0 AS bin_start, b.e1 AS bin_end, count(v.x) AS count
FROM b LEFT JOIN v ON v.column_name = b.column_name AND v.x >= b.e0
  AND (v.x < b.e1 OR (b.i = {bins - 1} AND v.x <= b.e1))
GROUP BY b.column_name, b.i, b.e0, b.e1"""


_GEO_JOIN = "measurements m LEFT JOIN site_info s ON m.SITE_ID = s.SITE_ID"

ELEVATION_HISTOGRAM_SQL = f"""SELECT bin, bin_start, bin_end, count FROM ({_histogram_sql(
    f"SELECT 'SITE_ELEV' AS column_name, s.SITE_ELEV AS x FROM {_GEO_JOIN} "
    "WHERE s.SITE_ELEV IS NOT NULL AND NOT isnan(s.SITE_ELEV)")})"""

ELEVATION_PH_PAIRS_SQL = f"""SELECT s.SITE_ELEV, m.PH_LAB FROM {_GEO_JOIN}
WHERE s.SITE_ELEV IS NOT NULL AND NOT isnan(s.SITE_ELEV) AND m.PH_LAB IS NOT NULL AND NOT isnan(m.PH_LAB)"""

_CHEMISTRY_LONG = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS x FROM measurements WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for c in CHEMISTRY_COLUMNS
)

CHEMISTRY_HISTOGRAMS_SQL = _histogram_sql(_CHEMISTRY_LONG)


def _correlation_sql() -> str:
    clean = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in CHEMISTRY_COLUMNS)
    parts = [
        f"SELECT '{a}' AS column_name_a, '{b}' AS column_name_b, "
        f"regr_sxy({b}, {a}) / nullif(sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})), 0) AS corr FROM c"
        for a in CHEMISTRY_COLUMNS for b in CHEMISTRY_COLUMNS
    ]
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH c AS (SELECT {clean} FROM measurements)
SELECT column_name_a AS column_a, column_name_b AS column_b, corr FROM ({body}) p"""


CORRELATION_MATRIX_SQL = _correlation_sql()

_CHEMISTRY_BY_TYPE = "\nUNION ALL\n".join(
    f"SELECT WATERBODY_TYPE, '{c}' AS column_name, {c} AS value FROM measurements "
    f"WHERE WATERBODY_TYPE IS NOT NULL AND {c} IS NOT NULL AND NOT isnan({c})"
    for c in CHEMISTRY_COLUMNS
)

_BOX_CTE = f"""WITH v AS ({_CHEMISTRY_BY_TYPE}),
q AS (SELECT WATERBODY_TYPE, column_name,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY 1, 2),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (SELECT f.WATERBODY_TYPE, f.column_name, f.q1, f.median, f.q3,
        CASE WHEN min(v.value) FILTER (WHERE v.value >= f.lf) IS NULL
               OR min(v.value) FILTER (WHERE v.value >= f.lf) > f.q1 THEN f.q1
             ELSE min(v.value) FILTER (WHERE v.value >= f.lf) END AS whisker_low,
        CASE WHEN max(v.value) FILTER (WHERE v.value <= f.hf) IS NULL
               OR max(v.value) FILTER (WHERE v.value <= f.hf) < f.q3 THEN f.q3
             ELSE max(v.value) FILTER (WHERE v.value <= f.hf) END AS whisker_high
      FROM f JOIN v USING (WATERBODY_TYPE, column_name)
      GROUP BY f.WATERBODY_TYPE, f.column_name, f.q1, f.median, f.q3)"""

BOX_STATISTICS_SQL = f"""{_BOX_CTE}
SELECT w.WATERBODY_TYPE, w.column_name, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
  count(*) FILTER (WHERE v.value < w.whisker_low OR v.value > w.whisker_high) AS n_outliers
FROM w JOIN v USING (WATERBODY_TYPE, column_name)
GROUP BY w.WATERBODY_TYPE, w.column_name, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high"""

BOX_OUTLIERS_SQL = f"""{_BOX_CTE}
SELECT v.WATERBODY_TYPE, v.column_name, v.value FROM v JOIN w USING (WATERBODY_TYPE, column_name)
WHERE v.value < w.whisker_low OR v.value > w.whisker_high"""
