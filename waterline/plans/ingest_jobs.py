"""Loading spreadsheet exports: cells, headers, types, dimensions and the fact backfill.

Workbooks arrive in a landing folder: sample exports under ``/ltm/``, site
catalogues under ``/sites/`` and the methods catalogue under ``/methods/``.
The jobs take the stored binary-file listing (``workbooks`` table) of that
folder; ``list_workbooks`` reads a live folder the same way.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.functions.headers import clean_dimension_header, clean_fact_header
from waterline.operators import typing as wb
from waterline.operators.batching import backfill_stamp
from waterline.plans.publish_jobs import verification_report
from waterline.schemas import MEASUREMENT_SCHEMA
from waterline.session import new_run_dir, table_path, use_utc
from waterline.sources.archive import ARCHIVE_PARTITION, with_ingest_month
from waterline.sources.workbooks import read_cells, unreadable

LOAD_TIME = "2025-01-01 00:00:00"

log = logging.getLogger(__name__)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, "workbooks"))


def _cells(spark: SparkSession, tables_dir: str, *fragments: str) -> DataFrame:
    files = _files(spark, tables_dir)
    if fragments:
        cond = None
        for fragment in fragments:
            c = F.col("path").contains(fragment)
            cond = c if cond is None else cond | c
        files = files.where(cond)
    return read_cells(files)


def workbook_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank cell of each workbook's first sheet, typed by kind."""
    return _cells(spark, tables_dir).select("path", "row", "col", "kind", "text")


def clean_dimension_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue headers cleaned into column names (trim; spaces and dots to underscores)."""
    return wb.headers(_cells(spark, tables_dir, "/sites/", "/methods/"), clean_dimension_header)


def clean_fact_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample-export headers cleaned into column names (upper-case; spaces to underscores)."""
    return wb.headers(_cells(spark, tables_dir, "/ltm/"), clean_fact_header)


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of each workbook column from its cells."""
    return wb.infer_file_types(_cells(spark, tables_dir))


def load_dimension(cells: DataFrame, path: str) -> DataFrame:
    """Assemble a catalogue table from cells, write it as Parquet (replacing it) and read it back.

    The stored table's row count and schema go to the log.
    """
    table = wb.assemble_table(cells, clean_dimension_header)
    table.write.mode("overwrite").parquet(path)
    stored = cells.sparkSession.read.parquet(path)
    log.info("%s: %d rows, %s", path, stored.count(), stored.schema.simpleString())
    return stored


def site_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site catalogue workbooks as the site dimension."""
    out = new_run_dir(spark, "dimensions")
    return load_dimension(_cells(spark, tables_dir, "/sites/"), f"{out}/site_info")


def methods_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The methods catalogue workbook as the methods dimension."""
    out = new_run_dir(spark, "dimensions")
    return load_dimension(_cells(spark, tables_dir, "/methods/"), f"{out}/methods")


def dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both catalogues; report each stored table's rows and columns."""
    out = new_run_dir(spark, "dimensions")
    cells = _cells(spark, tables_dir, "/sites/", "/methods/")
    return load_dimensions(cells, {"site_info": f"{out}/site_info", "methods": f"{out}/methods"})


_CATALOG_FOLDERS = {"site_info": "/sites/", "methods": "/methods/"}


def load_dimensions(cells: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Load every catalogue even when one fails; succeed only when all are stored.

    Returns the row and column counts of the stored tables, read back.
    """
    stored, failures = {}, {}
    for name, path in targets.items():
        try:
            stored[name] = load_dimension(cells.where(F.col("path").contains(_CATALOG_FOLDERS[name])), path)
        except Exception as exc:  # keep loading the other catalogue, then report both
            failures[name] = exc
    if failures:
        raise RuntimeError(f"dimension load failed for {sorted(failures)}") from next(iter(failures.values()))
    return verification_report(stored)


def conform_samples(table: DataFrame, keep_others: bool = False) -> DataFrame:
    """Workbook sample columns to the canonical twelve; text that is not a value becomes null.

    With ``keep_others`` the workbooks' other columns follow them unchanged.
    """
    present = {c.upper(): c for c in table.columns}
    cols = []
    for field in MEASUREMENT_SCHEMA.fields:
        source = present.get(field.name.upper())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{source}`")
        kind = dict(table.dtypes)[source]
        if field.dataType.typeName() == "timestamp" and kind == "string":
            value = wb.to_timestamp_text(c)
        elif field.dataType.typeName() == "string" and kind == "double":  # whole numbers are ids
            value = F.when(c == F.floor(c), c.cast("decimal(38,0)").cast("string")).otherwise(c.cast("string"))
        else:
            value = c.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    if keep_others:
        canonical = {name.upper() for name in MEASUREMENT_SCHEMA.names}
        cols += [F.col(f"`{c}`") for c in table.columns if c.upper() not in canonical]
    return table.select(*cols)


def workbook_backfill(spark: SparkSession, tables_dir: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Sample exports loaded into the archive as one bulk load (batch 1, one ingestion time).

    All their columns are stored, after the twelve that every archive has.
    """
    path = f"{new_run_dir(spark, 'backfill')}/raw/backfill"
    table = wb.assemble_table(_cells(spark, tables_dir, "/ltm/"), clean_fact_header)
    stamped = backfill_stamp(conform_samples(table, keep_others=True), datetime.fromisoformat(load_time))
    with_ingest_month(stamped).write.partitionBy(ARCHIVE_PARTITION).parquet(path)
    return spark.read.schema(stamped.schema).parquet(path).select(*(f"`{name}`" for name in stamped.columns))


def unreadable_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing files that are no readable workbooks, set aside while the others are loaded.

    Cells of the readable files and a copy of the set-aside ones are stored side
    by side; the number set aside goes to the log.
    """
    use_utc(spark)
    out = new_run_dir(spark, "landing")
    files = spark.read.parquet(table_path(tables_dir, "landing_files"))
    unreadable(files).write.parquet(f"{out}/unreadable")
    faults = spark.read.schema("path string, reason string").parquet(f"{out}/unreadable")
    files.join(faults, "path").write.parquet(f"{out}/set_aside")
    read_cells(files.join(faults, "path", "left_anti")).write.parquet(f"{out}/cells")
    log.info("%d landing files set aside in %s", faults.count(), out)
    return faults
