"""Workbook cells to typed tables: header names, column types and pivoting.

Types follow the cells of a column: ``bigint`` when every cell is a whole
number and none is blank; ``double`` when all cells are numbers and some are
fractional or blank (or the column is all blank); ``boolean`` when all cells
are booleans and none is blank; ``timestamp`` when every non-blank cell is a
date-styled number; otherwise ``string``.  Counting happens in one
aggregation per column; the pivot groups each sheet row's cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waterline.functions.timefmt import parse_sample_date
from waterline.session import reliable_checkpoint
from waterline.sources.workbooks import BOOLEAN, DATE, NUMBER

# Days between the spreadsheet epoch (1899-12-30) and the Unix epoch.
_EPOCH_OFFSET_DAYS = 25569


def headers(cells: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """``path``, ``col``, ``raw_header`` and ``clean_name`` of every header cell."""
    first = cells.where(F.col("row") == 1)
    return first.select("path", "col", F.col("text").alias("raw_header"), clean(F.col("text")).alias("clean_name"))


def _type_rule(n_cells: Column, n_number: Column, n_fraction: Column, n_boolean: Column, n_date: Column,
               blanks: Column) -> Column:
    return (
        F.when(n_cells == 0, F.lit("double"))
        .when((n_number == n_cells) & (n_fraction == 0) & (blanks == 0), F.lit("bigint"))
        .when(n_number == n_cells, F.lit("double"))
        .when((n_boolean == n_cells) & (blanks == 0), F.lit("boolean"))
        .when(n_date == n_cells, F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def _kind_counts(data: DataFrame, keys: list[str]) -> DataFrame:
    kind = F.col("kind")
    return data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_if(kind == NUMBER).alias("n_number"),
        F.count_if((kind == NUMBER) & (F.col("number") != F.floor("number"))).alias("n_fraction"),
        F.count_if(kind == BOOLEAN).alias("n_boolean"),
        F.count_if(kind == DATE).alias("n_date"),
    )


def _rows_per_file(cells: DataFrame) -> DataFrame:
    """Data rows of each file: every sheet row below the header up to the last used row."""
    return cells.groupBy("path").agg(F.greatest(F.max("row") - 1, F.lit(0)).alias("data_rows"))


def infer_file_types(cells: DataFrame) -> DataFrame:
    """``path``, ``col`` and ``inferred_type`` for each header cell of each file."""
    heads = cells.where(F.col("row") == 1).select("path", "col")
    counts = _kind_counts(cells.where(F.col("row") > 1), ["path", "col"])
    rows = _rows_per_file(cells)
    joined = heads.join(counts, on=["path", "col"], how="left").join(rows, on="path").fillna(
        0, subset=["n_cells", "n_number", "n_fraction", "n_boolean", "n_date"]
    )
    blanks = F.col("data_rows") - F.col("n_cells")
    rule = _type_rule(F.col("n_cells"), F.col("n_number"), F.col("n_fraction"), F.col("n_boolean"),
                      F.col("n_date"), blanks)
    return joined.select("path", "col", rule.alias("inferred_type"))


def column_names(cells: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """``path``, ``col`` and ``clean_name`` of every used column; one without a header is named by its position."""
    used = cells.select("path", "col").distinct()
    names = used.join(headers(cells, clean).select("path", "col", "clean_name"), on=["path", "col"], how="left")
    by_position = F.concat(F.lit("column_"), F.col("col").cast("string"))
    return names.select("path", "col", F.coalesce(F.nullif("clean_name", F.lit("")), by_position).alias("clean_name"))


def named_cells(cells: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """Data cells with the name of their column."""
    return cells.where(F.col("row") > 1).join(column_names(cells, clean), on=["path", "col"])


def _refuse_clashes(names: DataFrame) -> None:
    clash = names.groupBy("path", F.lower("clean_name").alias("name")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").first()
    if clash:
        raise ValueError(f"{clash.path}: {clash.n} columns are named {clash.name!r} once their headers are cleaned")


def column_types(cells: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """Type and position of every cleaned column name across all files together."""
    heads = column_names(cells, clean)
    counts = _kind_counts(named_cells(cells, clean), ["clean_name"])
    files = heads.select("path").distinct()
    # One number: the data rows of all files together; a file without a
    # column contributes blanks to it.
    total_rows = _rows_per_file(cells).join(files, on="path").agg(F.sum("data_rows")).first()[0] or 0
    positions = heads.groupBy("clean_name").agg(F.min("col").alias("position"))
    joined = positions.join(counts, on="clean_name", how="left").fillna(
        0, subset=["n_cells", "n_number", "n_fraction", "n_boolean", "n_date"]
    )
    blanks = F.lit(total_rows) - F.col("n_cells")
    rule = _type_rule(F.col("n_cells"), F.col("n_number"), F.col("n_fraction"), F.col("n_boolean"),
                      F.col("n_date"), blanks)
    return joined.select("clean_name", "position", rule.alias("inferred_type"))


def _typed(cell: Column, spark_type: str) -> Column:
    text, number = cell["text"], cell["number"]
    if spark_type == "bigint":
        return number.cast("long")
    if spark_type == "double":
        return number
    if spark_type == "boolean":
        return F.when(text.isNotNull(), text == F.lit("true"))
    if spark_type == "timestamp":
        micros = F.round((number - F.lit(_EPOCH_OFFSET_DAYS)) * F.lit(86_400_000_000.0)).cast("long")
        return F.timestamp_micros(micros)
    return text


def assemble_table(cells: DataFrame, clean: Callable[[Column], Column]) -> DataFrame:
    """One row per sheet row below the header, rows of all files together, typed columns.

    Blank rows above a file's last used row are kept.  Two columns of a file whose
    headers clean to the same name raise an error, as one would hide the other.

    Only the column list (names and types, a few rows) reaches the Spark
    driver; the rows are pivoted by the executors.  The cells are
    checkpointed first, so every workbook is decoded once although the
    column list and the pivot both read them.
    """
    cells = reliable_checkpoint(cells)
    _refuse_clashes(column_names(cells, clean))
    types = column_types(cells, clean).orderBy("position", "clean_name").collect()
    names = [t.clean_name for t in types]
    data = named_cells(cells, clean).select(
        "path", "row", "clean_name", F.struct("text", "number").alias("cell")
    )
    wide = data.groupBy("path", "row").pivot("clean_name", names).agg(F.first("cell"))
    sheet_rows = _rows_per_file(cells).where("data_rows > 0").select(
        F.col("path").alias("_path"), F.explode(F.sequence(F.lit(2), F.col("data_rows") + 1)).alias("_row")
    )
    wide = sheet_rows.join(wide, (F.col("_path") == F.col("path")) & (F.col("_row") == F.col("row")), "left")
    return wide.select(*[_typed(F.col(f"`{t.clean_name}`"), t.inferred_type).alias(t.clean_name) for t in types])


def to_timestamp_text(text: Column) -> Column:
    """Sampling dates that arrive as text: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``."""
    return F.coalesce(parse_sample_date(text), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
