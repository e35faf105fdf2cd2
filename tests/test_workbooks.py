"""Workbook decoding, header cleanup, type inference and table assembly on generated files."""

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from waterline.functions.headers import clean_dimension_header, clean_fact_header
from waterline.operators import typing as wb
from waterline.plans.ingest_jobs import conform_samples, load_dimension
from waterline.sources.workbooks import fault, read_cells, unreadable, workbook_cells

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _cell(ref, value):
    """A cell: str -> shared string index via ('s', i), ('inline', text), ('b', 0/1), ('date', serial), number."""
    if isinstance(value, tuple):
        kind, v = value
        if kind == "s":
            return f'<c r="{ref}" t="s"><v>{v}</v></c>'
        if kind == "inline":
            return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
        if kind == "b":
            return f'<c r="{ref}" t="b"><v>{v}</v></c>'
        if kind == "date":
            return f'<c r="{ref}" s="1"><v>{v}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_workbook(rows, shared, second_sheet=None):
    """Build a minimal .xlsx in memory; made up for the test."""
    sheet_rows = []
    for r, cells in rows.items():
        xml = "".join(_cell(f"{col}{r}", v) for col, v in cells.items())
        sheet_rows.append(f'<row r="{r}">{xml}</row>')
    sheet = f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>'
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    sheets = '<sheet name="Data" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/>')
    if second_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId9"/>'
        rels += ('<Relationship Id="rId9" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
                 'worksheet" Target="worksheets/sheet2.xml"/>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} xmlns:r="http://schemas.openxmlformats.org/'
                   f'officeDocument/2006/relationships"><sheets>{sheets}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.'
                   f'openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
        z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet {NS}><numFmts><numFmt numFmtId="164" '
                   'formatCode="yyyy-mm-dd"/></numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs>'
                   '</styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml", second_sheet)
    return buf.getvalue()


SHARED = ["SITE_ID", " Lake Area.ha ", "Count", "Flag", "Installed", "Mixed", "S1", "S2", "text"]
ROWS = {
    1: {"A": ("s", 0), "B": ("s", 1), "C": ("s", 2), "D": ("s", 3), "E": ("s", 4), "F": ("s", 5)},
    2: {"A": ("s", 6), "B": 1.5, "C": 3, "D": ("b", 1), "E": ("date", 37536), "F": 7},
    3: {"A": ("inline", "S2 "), "C": 4, "D": ("b", 0), "F": ("s", 8)},
    4: {"A": ("s", 7), "B": 2, "C": 5, "D": ("b", 1), "E": ("date", 37537.5)},
}
NOTES = f'<?xml version="1.0"?><worksheet {NS}><sheetData><row r="1"><c r="A1"><v>99</v></c></row></sheetData></worksheet>'


def files(spark, n=1):
    content = make_workbook(ROWS, SHARED, second_sheet=NOTES)
    rows = [(f"file:/landing/sites/cat_{i}.xlsx", datetime(2024, 1, 1), len(content), content) for i in range(n)]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


def test_cells_keep_positions_kinds_and_text():
    cells = {(r, c): (k, t) for r, c, k, t, _ in workbook_cells(make_workbook(ROWS, SHARED, NOTES))}
    assert cells[(1, 2)] == ("string", " Lake Area.ha ")
    assert cells[(2, 2)] == ("number", "1.5") and cells[(2, 3)] == ("number", "3")
    assert cells[(2, 4)] == ("boolean", "true") and cells[(3, 4)] == ("boolean", "false")
    assert cells[(2, 5)] == ("date", "2002-10-07")
    assert cells[(3, 1)] == ("string", "S2 ")
    assert (3, 2) not in cells and (3, 5) not in cells  # skipped cells stay absent
    assert max(r for r, _ in cells) == 4  # the second sheet is ignored


def test_header_cleanup(spark):
    cells = read_cells(files(spark))
    dims = {r.raw_header: r.clean_name for r in wb.headers(cells, clean_dimension_header).collect()}
    facts = {r.raw_header: r.clean_name for r in wb.headers(cells, clean_fact_header).collect()}
    assert dims[" Lake Area.ha "] == "Lake_Area_ha" and facts[" Lake Area.ha "] == "_LAKE_AREA.HA_"


def test_type_inference(spark):
    types = {r.col: r.inferred_type for r in wb.infer_file_types(read_cells(files(spark))).collect()}
    assert types == {1: "string", 2: "double", 3: "bigint", 4: "boolean", 5: "timestamp", 6: "string"}


def test_two_workbooks_make_one_typed_table(spark):
    table = wb.assemble_table(read_cells(files(spark, n=2)), clean_dimension_header)
    assert table.columns == ["SITE_ID", "Lake_Area_ha", "Count", "Flag", "Installed", "Mixed"]
    assert dict(table.dtypes) == {
        "SITE_ID": "string", "Lake_Area_ha": "double", "Count": "bigint", "Flag": "boolean",
        "Installed": "timestamp", "Mixed": "string",
    }
    assert table.count() == 6
    row = table.where(F.col("SITE_ID") == "S1").first()
    assert row.Lake_Area_ha == 1.5 and row.Count == 3 and row.Flag is True and row.Mixed == "7"
    assert row.Installed == datetime(2002, 10, 7)
    blank = table.where(F.col("SITE_ID") == "S2 ").first()
    assert blank.Lake_Area_ha is None and blank.Installed is None


def test_blank_columns_and_booleans_with_blanks(spark):
    shared = ["Empty", "Flag", "Whole"]
    rows = {1: {"A": ("s", 0), "B": ("s", 1), "C": ("s", 2)}, 2: {"B": ("b", 1), "C": 1}, 3: {"C": 2}}
    content = make_workbook(rows, shared)
    df = spark.createDataFrame([("file:/landing/sites/x.xlsx", content)], "path string, content binary")
    types = {r.col: r.inferred_type for r in wb.infer_file_types(read_cells(df)).collect()}
    assert types == {1: "double", 2: "string", 3: "bigint"}


def test_landing_folder_listing_reads_the_same_cells(spark, scratch):
    import os

    from waterline.sources.workbooks import list_workbooks

    folder = os.path.join(scratch, "landing", "sites")
    os.makedirs(folder)
    with open(os.path.join(folder, "cat_0.xlsx"), "wb") as f:
        f.write(make_workbook(ROWS, SHARED, second_sheet=NOTES))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a workbook")
    cells = read_cells(list_workbooks(spark, os.path.join(scratch, "landing")))
    assert cells.select("path").distinct().count() == 1
    assert cells.count() == len(list(workbook_cells(make_workbook(ROWS, SHARED, NOTES))))


def test_rich_text_runs_join_and_phonetic_runs_are_ignored():
    import zipfile as zf

    rich = "<si><r><t>Lake </t></r><r><t>Champlain</t></r><rPh sb=\"0\" eb=\"1\"><t>reading</t></rPh></si>"
    content = make_workbook({1: {"A": ("s", 0)}, 2: {"A": ("s", 1)}}, ["Name"])
    buf = io.BytesIO()
    with zf.ZipFile(io.BytesIO(content)) as src, zf.ZipFile(buf, "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename == "xl/sharedStrings.xml":
                data = data.replace(b"</sst>", rich.encode() + b"</sst>")
            dst.writestr(item, data)
    cells = {(r, c): t for r, c, _, t, _ in workbook_cells(buf.getvalue())}
    assert cells[(2, 1)] == "Lake Champlain"


def test_iso_date_cells_and_non_numeric_values():
    content = make_workbook({1: {"A": ("s", 0), "B": ("s", 0)}, 2: {"A": 1.0, "B": 2.0}}, ["H"])
    content = _replace_sheet_cells(content, b'<c r="A2"><v>1.0</v></c>', b'<c r="A2" t="d"><v>2002-10-07T00:00:00</v></c>')
    content = _replace_sheet_cells(content, b'<c r="B2"><v>2.0</v></c>', b'<c r="B2"><v>n/a</v></c>')
    cells = {(r, c): (k, t, n) for r, c, k, t, n in workbook_cells(content)}
    assert cells[(2, 1)] == ("date", "2002-10-07", 37536.0)
    assert cells[(2, 2)] == ("string", "n/a", None)


def _replace_sheet_cells(content, old, new):
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as src, zipfile.ZipFile(out, "w") as dst:
        for item in src.infolist():
            data = src.read(item.filename)
            if item.filename == "xl/worksheets/sheet1.xml":
                data = data.replace(old, new)
            dst.writestr(item, data)
    return out.getvalue()


def _catalogue(spark, rows, shared):
    content = make_workbook(rows, shared)
    return read_cells(spark.createDataFrame([("file:/landing/sites/x.xlsx", content)], "path string, content binary"))


def test_blank_rows_and_columns_without_a_header_are_kept(spark):
    rows = {1: {"A": ("s", 0)}, 2: {"A": 1, "B": 5}, 4: {"A": 2}}
    table = wb.assemble_table(_catalogue(spark, rows, ["Depth"]), clean_dimension_header)
    assert table.columns == ["Depth", "column_2"]
    assert sorted(table.collect(), key=str) == sorted([(1.0, 5.0), (None, None), (2.0, None)], key=str)


def test_headers_that_clean_to_one_name_are_refused(spark):
    rows = {1: {"A": ("s", 0), "B": ("s", 1)}, 2: {"A": 1, "B": 5}}
    with pytest.raises(ValueError, match="site_id"):
        wb.assemble_table(_catalogue(spark, rows, ["Site ID", "Site.ID"]), clean_dimension_header)


def test_samples_keep_other_columns_on_request(spark):
    table = spark.createDataFrame([(20000083.0, 1.5)], "SITE_ID double, DEPTH double")
    assert "DEPTH" not in conform_samples(table).columns
    row = conform_samples(table, keep_others=True).first()
    assert row.SITE_ID == "20000083" and row.DEPTH == 1.5


def test_catalogue_load_reports_rows_and_schema(spark, scratch, caplog):
    cells = _catalogue(spark, {1: {"A": ("s", 0)}, 2: {"A": 1}}, ["Depth"])
    with caplog.at_level("INFO", logger="waterline"):
        assert load_dimension(cells, f"{scratch}/sites").collect() == [(1,)]
    assert "1 rows, struct<Depth:bigint>" in caplog.text


def _without(content, name, replacement=None):
    """The workbook without one of its parts, or with other text in it."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            if part != name:
                new.writestr(part, old.read(part))
            elif replacement is not None:
                new.writestr(part, replacement)
    return out.getvalue()


def test_unreadable_files_are_found_by_their_content(spark):
    # Made up for the test: files damaged in different ways.
    good = make_workbook({1: {"A": ("s", 0)}, 2: {"A": 1}}, ["Site"], second_sheet=f"<worksheet {NS}/>")
    first = "xl/worksheets/sheet1.xml"
    at = good.index(b"<sheetData>")
    files = {
        "good.xlsx": (good, None), "good.bin": (good, None), "empty.xlsx": (b"", "zip"), "text.xlsx": (b"SITE_ID,PH_LAB", "zip"),
        "cut.xlsx": (good[: len(good) // 2], "zip"), "flipped.xlsx": (good[:at] + b"?" + good[at + 1 :], "zip"),
        "no_workbook.xlsx": (_without(good, "xl/workbook.xml"), "sheet"), "no_sheet.xlsx": (_without(good, first), "sheet"),
        "open_tag.xlsx": (_without(good, first, f"<worksheet {NS}><sheetData>"), "sheet"),
    }
    assert {name: fault(content) for name, (content, _) in files.items()} == {name: why for name, (_, why) in files.items()}
    listing = spark.createDataFrame([(name, content) for name, (content, _) in files.items()], "path string, content binary")
    assert {r.path: r.reason for r in unreadable(listing).collect()} == {n: why for n, (_, why) in files.items() if why}


def _changed(content, name, change):
    """The workbook with one part changed, or removed where ``change`` gives None."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for part in old.namelist():
            data = change(old.read(part)) if part == name else old.read(part)
            if data is not None:
                new.writestr(part, data)
    return out.getvalue()


def test_cells_without_references_keep_their_places():
    import re

    content = make_workbook({1: {"A": 1, "B": 2}, 2: {"A": 3}, 3: {"A": 4, "B": 5}}, [])
    bare = _changed(content, "xl/worksheets/sheet1.xml", lambda xml: re.sub(rb' r="[A-Z]*[0-9]+"', b"", xml))
    assert [c[:2] for c in workbook_cells(bare)] == [c[:2] for c in workbook_cells(content)] == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2)]


@pytest.mark.parametrize("damage", [lambda xml: xml[:60], lambda xml: b"<sst/>", lambda xml: None])
def test_a_workbook_with_damaged_texts_leaves_the_others_alone(spark, damage):
    good = make_workbook(ROWS, SHARED)
    rows = [("good", good), ("bad", _changed(good, "xl/sharedStrings.xml", damage)), ("none", b"")]
    cells = read_cells(spark.createDataFrame(rows, "path string, content binary"))
    assert {r.path for r in cells.collect()} == {"good"}


def test_backfill_keeps_all_columns_of_the_workbooks(spark):
    from tests.conftest import tables
    from waterline.plans import ingest_jobs
    from waterline.schemas import MEASUREMENT_COLUMNS

    folder = tables("sf0.001")
    cells = ingest_jobs.workbook_ingest(spark, folder).where("path LIKE '%/ltm/%'")
    headers = {r.text.upper().replace(" ", "_") for r in cells.where("row = 1").collect()}
    loaded = ingest_jobs.workbook_backfill(spark, folder)
    assert loaded.columns[:12] == MEASUREMENT_COLUMNS
    assert {c.upper() for c in loaded.columns} == headers | {c.upper() for c in MEASUREMENT_COLUMNS}
    assert loaded.count() == cells.where("row > 1").select("path", "row").distinct().count()
    assert [tuple(r) for r in loaded.select("batch_id").distinct().collect()] == [(1,)]


def test_catalogue_jobs_load_what_the_workbooks_hold(spark):
    from tests.conftest import tables
    from waterline.plans import ingest_jobs

    folder = tables("sf0.001")
    cells = ingest_jobs.workbook_ingest(spark, folder)
    report = {r.table_name: (r.row_count, r.column_count) for r in ingest_jobs.dimension_load(spark, folder).collect()}
    for name, part, job in (("site_info", "/sites/", ingest_jobs.site_catalog_load), ("methods", "/methods/", ingest_jobs.methods_catalog_load)):
        own = cells.where(F.col("path").contains(part))
        rows = own.where("row > 1").select("path", "row").distinct().count()
        loaded = job(spark, folder)
        assert report[name] == (rows, len(loaded.columns)) and loaded.count() == rows
        assert not any(" " in c or "." in c for c in loaded.columns)
