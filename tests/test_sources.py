"""Workbook and CSV sources and sinks: values come back exactly as written.

The cell values and texts here are made up for the tests.
"""

import gzip
import io
import os
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from padron import schemas
from padron.sources import workbook as wb
from padron.sources.csv import read_csv, read_csv_files, write_csv


def test_render_and_decode_shared_and_inline(tmp_path):
    rows = [(1, ["Título", None, " espacio ", "a&b<c>", "x\ny"]),
            (3, [None, "AREA # 02", "Caba", "12", "-"]),
            (7, [None, None, "tab\tcr\rctl\x01", "_x0041_", None])]
    for strings in ("shared", "inline"):
        payload = wb.render_workbook([("Cuadro", rows), ("Notas", [(1, ["otra hoja"])])], strings)
        with zipfile.ZipFile(io.BytesIO(payload)) as zf:
            sheets, shared = wb.workbook_sheets(zf)
            assert [name for name, _ in sheets] == ["Cuadro", "Notas"]
            decoded = list(wb.sheet_rows(zf, sheets[0][1], shared, 5))
        assert decoded == rows


def test_sparse_cells_without_references():
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             '<sheetData><row r="2"><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r>'
             '<rPh><t>x</t></rPh></is></c><c r="D2" t="b"><v>1</v></c><c><v>3.5</v></c></row>'
             '<row><c r="B3" t="str"><v>f</v></c><c r="Z3"><v>9</v></c></row></sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("s.xml", sheet)
    with zipfile.ZipFile(buf) as zf:
        rows = list(wb.sheet_rows(zf, "s.xml", [], 5))
        wide = list(wb.sheet_rows(zf, "s.xml", [], None))
    assert rows == [(2, ["ab", None, None, "TRUE", "3.5"]), (3, [None, "f", None, None, None])]
    assert wide[1][1][25] == "9" and len(wide[1][1]) == 26


def _sheet_package(rows: str) -> zipfile.ZipFile:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("s.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                             f"<sheetData>{rows}</sheetData></worksheet>")
    return zipfile.ZipFile(buf)


def test_plain_and_other_rows_mix(monkeypatch):
    rows = ('<row r="1"><c r="A1" t="s"><v>1</v></c><c r="C1" s="4"/></row>'
            '<row r="2"><c r="B2" t="inlineStr"><is><t>a&amp;b</t></is></c></row>'
            '<row><c r="B3"><v>7</v></c></row>\n<row r="5" spans="1:2"><c r="F5"><v>1</v></c></row><row r="6"/>'
            '<row r="7"><c r="A7"><f>B1</f><v>8</v></c></row><row r="8"><c r="B8" t="str"><v>é_x0041_</v></c></row>'
            '<!-- <row r="9"><c r="A9"><v>9</v></c></row> --><row r="10"><c r="A10"><v>10</v></c></row>')
    for piece in (1 << 18, 150):
        monkeypatch.setattr(wb, "_PIECE", piece)
        assert list(wb.sheet_rows(_sheet_package(rows), "s.xml", ["x", "y"], 2)) == [
            (1, ["y", None]), (2, [None, "a&b"]), (3, [None, "7"]), (7, ["8", None]), (8, [None, "éA"]), (10, ["10", None])]


def test_plain_rows_skip_the_xml_parser(monkeypatch):
    parsed = []

    class Parser:
        def __init__(self, **options):
            self.__dict__["real"] = create(**options)

        def __setattr__(self, name, value):
            setattr(self.real, name, value)

        def Parse(self, data, *last):
            parsed.append(len(data))
            return self.real.Parse(data, *last)

    create = wb.expat.ParserCreate
    monkeypatch.setattr(wb.expat, "ParserCreate", Parser)
    rows = "".join(f'<row r="{n}"><c r="A{n}"><v>{n}</v></c></row>' for n in range(1, 20_001))
    assert len(list(wb.sheet_rows(_sheet_package(rows), "s.xml", [], 5))) == 20_000
    assert sum(parsed) < 1_000


def test_read_workbook_grid_any_case_first_sheet(spark, tmp_path):
    grid = spark.createDataFrame([
        ("censo2010/a.xlsX", "Cuadro", 0, -1, ["t", None, None, None, None]),
        ("censo2010/a.xlsX", "Cuadro", 0, 5, [None, "AREA # 02", None, None, None]),
        ("censo2010/a.xlsX", "Notas", 1, 0, ["nota", None, None, None, None]),
        ("censo2022/b.XLSX", "Cuadro", 0, 0, [None, None, "3", "4", "5"]),
        ("censo2022/c.xlsx", "Cuadro", 0, 2, [None, None, None, None, None]),
        ("censo2022/c.xlsx", "Cuadro", 0, 3, ["x", "", None, None, "y"]),
    ], schemas.CENSUS_GRID)
    folder = str(tmp_path / "books")
    assert wb.write_workbooks(grid, folder) == 3
    with open(os.path.join(folder, "censo2022", "ignored.csv"), "w") as f:
        f.write("not a workbook")
    back = wb.read_workbook_grid(spark, folder)
    rows = sorted((r.path, r.sheet, r.sheet_index, r.row_idx, tuple(r.cells)) for r in back.collect())
    assert rows == [
        ("censo2010/a.xlsX", "Cuadro", 0, -1, ("t", None, None, None, None)),
        ("censo2010/a.xlsX", "Cuadro", 0, 5, (None, "AREA # 02", None, None, None)),
        ("censo2022/b.XLSX", "Cuadro", 0, 0, (None, None, "3", "4", "5")),
        ("censo2022/c.xlsx", "Cuadro", 0, 3, ("x", "", None, None, "y")),
    ]


def test_workbooks_of_any_name_are_read(spark, tmp_path):
    names = ["lote #1.xlsx", "lote #2.xlsx", "a%20b.xlsx", "que?.xlsx", "_uno.xlsx", ".dos.XLSX", "sub #3/_tres.xlsx"]
    grid = spark.createDataFrame([(name, "Cuadro", 0, 0, [name, None, None, None, None]) for name in names],
                                 schemas.CENSUS_GRID)
    folder = str(tmp_path / "libros #")
    payload = wb.render_workbook([("Cuadro", [(1, ["establecimiento_nombre"]), (2, ["uno"])])])
    for name in names:  # written directly: the names are not those of URIs
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(wb.render_workbook([("Cuadro", [(2, [name])])]))
    back = wb.read_workbook_grid(spark, folder)
    assert sorted((r.path, r.cells[0]) for r in back.collect()) == sorted((r.path, r.cells[0]) for r in grid.collect())
    other = tmp_path / "registros"
    other.mkdir()
    for name in ("_a #1.xlsx", "b #1.xlsx", "b #2.xlsx"):
        (other / name).write_bytes(payload)
    schema = schemas.HEALTH_FACILITIES.__class__([schemas.HEALTH_FACILITIES["establecimiento_nombre"]])
    assert wb.read_workbook_table(spark, str(other), schema).count() == 3


def test_read_workbook_table_by_header_name(spark, tmp_path):
    table = spark.createDataFrame(
        [(50000000000001, "Hospital 'A'", 6, 270, " Ezeiza ", None, None, "Mixta", None),
         (50000000000002, None, None, 5, "Dep, Sur", "Loc", "Calle 1", None, "Bajo riesgo")],
        schemas.HEALTH_FACILITIES)
    folder = str(tmp_path / "registro")
    shuffled = table.select(*reversed(table.columns))
    assert wb.write_table_workbooks(shuffled, folder, files=2) >= 1
    back = wb.read_workbook_table(spark, folder, schemas.HEALTH_FACILITIES)
    assert back.columns == table.columns
    assert sorted(back.collect()) == sorted(table.collect())


def test_workbook_header_missing_column_fails(spark, tmp_path):
    table = spark.createDataFrame([(1, "x")], "establecimiento_id bigint, otro string")
    folder = str(tmp_path / "malo")
    wb.write_table_workbooks(table, folder, files=1)
    with pytest.raises(Exception, match="no column named"):
        wb.read_workbook_table(spark, folder, schemas.HEALTH_FACILITIES).collect()


def test_csv_round_trip_keeps_text(spark, tmp_path):
    rows = [("06270", 6, "Ezeiza "), ("06277", 6, "D'Olivera"), ("02001", 2, "Comuna, \"1\""),
            ("30001", 30, "Línea\nnueva"), ("30002", 30, None), ("30003", 30, "  ")]
    df = spark.createDataFrame(rows, schemas.DEPARTMENTS)
    path = str(tmp_path / "dep")
    write_csv(df.orderBy("provincia_id", "id"), path)
    back = read_csv(spark, path, schemas.DEPARTMENTS)
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_csv_header_is_checked(spark, tmp_path):
    df = spark.createDataFrame([("1", 2, "x")], "codigo string, provincia_id int, nombre string")
    path = str(tmp_path / "otro")
    write_csv(df, path)
    with pytest.raises(Exception):
        read_csv(spark, path, schemas.DEPARTMENTS).collect()


def test_csv_quoted_comma_in_value(spark, tmp_path):
    path = str(tmp_path / "conteo.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("codigo_def,categorias\nI21,\"Circulatorio, agudo\"\n")
    back = read_csv(spark, path, schemas.CAUSE_CATEGORIES)
    assert [tuple(r) for r in back.collect()] == [("I21", "Circulatorio, agudo")]


def test_written_csv_files_are_bounded_and_packed_ones_are_read(spark, tmp_path):
    df = spark.range(10).select(F.col("id").cast("string").alias("codigo_def"), F.lit("línea\nnueva").alias("categorias"))
    folder = str(tmp_path / "categorias")
    write_csv(df.coalesce(1), folder, rows_per_file=4, compression="gzip")
    assert len([name for name in os.listdir(folder) if name.endswith(".csv.gz")]) == 3
    first = min(name for name in os.listdir(folder) if name.endswith(".gz"))
    os.rename(os.path.join(folder, first), os.path.join(folder, "_uno.csv.gz"))
    back = read_csv_files(spark, folder, schemas.CAUSE_CATEGORIES)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_files_are_packed_at_the_fast_level(spark, tmp_path):
    df = spark.range(50_000).select(F.concat(F.lit("I"), F.col("id") * 7919 % 10_007).alias("codigo_def"), F.lit("Circulatorio").alias("categorias"))
    write_csv(df.coalesce(1), str(tmp_path / "categorias"), compression="gzip")
    packed = next((tmp_path / "categorias").glob("*.gz")).read_bytes()
    fast, usual = (len(gzip.compress(gzip.decompress(packed), level)) for level in (1, 6))
    assert abs(len(packed) - fast) < abs(len(packed) - usual)


def test_columns_of_a_sheet_render_like_its_rows():
    columns = [["a&b", None, "a&b", "_x0041_"], [1, 2, None, 2], [True, None, False, True], [0.5, float("nan"), None, 1e22]]
    rows = [(k + 3, [column[k] for column in columns]) for k in range(4)]
    for strings in ("shared", "inline"):
        shared = {}
        body = wb._rows_xml(pa.array([number for number, _ in rows]), [pa.array(c) for c in columns], strings, shared)
        decoded = []
        for payload in (wb._package([("Hoja", body)], shared), wb.render_workbook([("Hoja", rows)], strings)):
            with zipfile.ZipFile(io.BytesIO(payload)) as zf:
                sheets, texts = wb.workbook_sheets(zf)
                decoded.append(list(wb.sheet_rows(zf, sheets[0][1], texts, None)))
        assert decoded[0] == decoded[1] and decoded[0][0] == (3, ["a&b", "1", "TRUE", "0.5"])
