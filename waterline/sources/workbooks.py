"""Spreadsheet (.xlsx) files in a landing folder, read as typed cells.

A workbook cannot be split, so parallelism is across files: each task
decodes the first sheet of its files with ``zipfile`` and ``xml.etree`` and
emits one row per non-blank cell.  Naming, typing and pivoting the cells into
tables all happen afterwards in Spark.
"""

from __future__ import annotations

import io
import logging
import math
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from datetime import date, datetime, timedelta
from xml.etree import ElementTree as ET

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376, 18.8.30).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_EXCEL_EPOCH = date(1899, 12, 30)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("number", T.DoubleType()),
    ]
)

STRING, NUMBER, BOOLEAN, DATE = "string", "number", "boolean", "date"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_item_text(si) for si in root.iter(f"{_MAIN}si")]


def _item_text(item: ET.Element) -> str:
    """Text of a string item: its own ``t``, or its rich-text runs; phonetic runs are not text."""
    own = item.find(f"{_MAIN}t")
    if own is not None:
        return own.text or ""
    return "".join(t.text or "" for run in item.findall(f"{_MAIN}r") for t in run.findall(f"{_MAIN}t"))


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[ymdhs]", stripped)) and "general" not in stripped


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell formats that display a number as a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {
        int(f.get("numFmtId")): f.get("formatCode", "")
        for f in root.iter(f"{_MAIN}numFmt")
    }
    xfs = root.find(f"{_MAIN}cellXfs")
    dates = set()
    for i, xf in enumerate(xfs.findall(f"{_MAIN}xf") if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_code(custom[fmt])):
            dates.add(i)
    return dates


def number_text(value: float) -> str:
    """Shortest decimal form; whole numbers without a fraction."""
    if value.is_integer():
        return str(int(value))
    return np.format_float_positional(value, trim="-")


def _number(raw: str) -> float | None:
    try:
        value = float(raw)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def iso_date_serial(raw: str) -> float | None:
    """Day serial (days from 1899-12-30) of an ISO date cell, as strict-format files store dates."""
    try:
        moment = datetime.fromisoformat(raw.strip().rstrip("Z"))
    except ValueError:
        return None
    delta = moment - datetime(1899, 12, 30)
    return delta.days + delta.seconds / 86400 + delta.microseconds / 86_400_000_000


def serial_date_text(serial: float) -> str:
    return (_EXCEL_EPOCH + timedelta(days=math.floor(serial))).isoformat()


def workbook_cells(content: bytes) -> Iterator[tuple[int, int, str, str, float | None]]:
    """``(row, col, kind, text, number)`` for every non-blank cell of the first sheet."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(z)
    date_styles = _date_styles(z)
    with z.open(_first_sheet_path(z)) as sheet:
        row_no = 0
        col_no = 0
        for event, elem in ET.iterparse(sheet, events=("start", "end")):
            tag = elem.tag
            if tag == f"{_MAIN}row":
                if event == "start":  # rows and cells without a reference follow the one before
                    row_no, col_no = int(elem.get("r", row_no + 1)), 0
                else:
                    elem.clear()
                continue
            if tag != f"{_MAIN}c" or event == "start":
                continue
            ref = elem.get("r")
            match = _REF.match(ref) if ref else None
            if match:
                col_no, row_no = _column_number(match.group(1)), int(match.group(2))
            else:
                col_no += 1
            kind = elem.get("t", "n")
            v = elem.find(f"{_MAIN}v")
            raw = v.text if v is not None else None
            if kind == "inlineStr":
                node = elem.find(f"{_MAIN}is")
                text = _item_text(node) if node is not None else None
                cell = (STRING, text, None) if text is not None else None
            elif raw is None:
                cell = None
            elif kind == "s":
                cell = (STRING, strings[int(raw)], None)
            elif kind in ("str", "e"):
                cell = (STRING, raw, None)
            elif kind == "b":
                cell = (BOOLEAN, "true" if raw.strip() in ("1", "true") else "false", None)
            elif kind == "d":
                serial = iso_date_serial(raw)
                cell = (DATE, serial_date_text(serial), serial) if serial is not None else (STRING, raw, None)
            else:
                value = _number(raw)
                if value is None:
                    cell = (STRING, raw, None)
                elif int(elem.get("s", "0")) in date_styles:
                    cell = (DATE, serial_date_text(value), value)
                else:
                    cell = (NUMBER, number_text(value), value)
            elem.clear()
            if cell is not None:
                yield row_no, col_no, cell[0], cell[1], cell[2]


# A decoded workbook leaves its task in parts of so many cells.
CELLS_AT_ONCE = 50_000


# What damaged workbooks raise.
FAULTS = (
    zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError, RuntimeError, ValueError, LookupError, AttributeError, TypeError,
)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in CELL_SCHEMA.fields]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            parts = []
            try:
                cells = ((path, *cell) for cell in workbook_cells(bytes(content)))
                while part := list(islice(cells, CELLS_AT_ONCE)):
                    parts.append(pd.DataFrame(part, columns=columns))
            except FAULTS as error:
                logging.getLogger("waterline.sources.workbooks").warning("%s is left out: %r", path, error)
            else:
                yield from parts


def _spread(files: DataFrame) -> DataFrame:
    """``path`` and ``content`` of the files, dealt out to many tasks."""
    # Ship this module's code with the task, so executors need not have the
    # package installed to decode workbooks.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # With a given number of partitions small files aren't put back into one task.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return files.select("path", "content").repartition(tasks, "path")


def read_cells(files: DataFrame) -> DataFrame:
    """Cells of every file in a binary-file listing (``path``, ``content``).

    A file that cannot be decoded to its end gives no cells and leaves the others alone;
    the log of the task names it.
    """
    return _spread(files).mapInPandas(_decode_batches, CELL_SCHEMA)


def fault(content: bytes) -> str | None:
    """Why a file is no readable workbook: ``zip`` for a damaged or foreign file, ``sheet`` for its first sheet."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if archive.testzip() is not None:
            return "zip"
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError):
        return "zip"
    try:
        with archive.open(_first_sheet_path(archive)) as sheet:
            for _, element in ET.iterparse(sheet):
                element.clear()
    except (KeyError, ValueError, AttributeError, ET.ParseError):
        return "sheet"
    return None


def unreadable(files: DataFrame) -> DataFrame:
    """``path`` and ``reason`` of the files in a binary-file listing that are no readable workbooks."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reasons = pd.DataFrame({"path": batch["path"], "reason": [fault(bytes(c)) for c in batch["content"]]})
            yield reasons[reasons["reason"].notna()]

    return _spread(files).mapInPandas(check, "path string, reason string")


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """A landing folder's spreadsheets as a binary-file listing."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
