"""Delivered files, corrected years and CSV deliveries. All names and counts are made up for the tests."""

import os

from padron import jobs, run, schemas
from padron.plans import revision
from padron.plans.deaths import build_deaths
from padron.sources import workbook as wb
from padron.sources.csv import read_csv, read_csv_files

NAMES = ["_censo=2010.xlsx", "_metadata.xlsx", "_common_metadata.XLSX", "_sub/a.xlsx", ".sub/b #1.xlsx", "_x=1/_c.xlsx",
         "plain.xlsx", "sub/_d%20e.xlsx", "sub/deep/f?.xlsx", ".g.xlsx"]


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_every_workbook_counts_once(spark, tmp_path):
    folder = tmp_path / "in"
    for name in NAMES:
        write(folder / name, wb.render_workbook([("Hoja", [(2, [name])])]))
    write(folder / "_other.txt", b"x")
    rows = wb.read_workbook_grid(spark, str(folder)).collect()
    assert sorted((r.path, r.cells[0]) for r in rows) == sorted((x, x) for x in NAMES)


def test_every_csv_file_counts_once(spark, tmp_path):
    names = ["_a.csv", ".b.CSV", "c=1.csv", "_d=2.csv", "sub #/e.csv", "_sub/f%20.csv"]
    for name in names:
        write(tmp_path / "in" / name, f'codigo_def,categorias\n{name},"uno, ""dos""\n tres "\n'.encode())
    write(tmp_path / "in" / "_SUCCESS", b"")
    rows = read_csv_files(spark, str(tmp_path / "in"), schemas.CAUSE_CATEGORIES).collect()
    assert sorted(r.codigo_def for r in rows) == sorted(names)
    assert {r.categorias for r in rows} == {'uno, "dos"\n tres '}
    single = str(tmp_path / "in" / "_a.csv")
    assert [r.codigo_def for r in read_csv_files(spark, single, schemas.CAUSE_CATEGORIES).collect()] == ["_a.csv"]


def death(year, code, text, n=1):
    return (year, 2, "X", code, text, "femenino", "0 a 14", n)


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_a_correction_replaces_its_years_and_settles_codes_everywhere(spark, tmp_path):
    old = [death(2019, "I10", "a", 5), death(2019, "R99", None, 2), death(2019, "B20", "b"), death(2020, "B20", "b", 4)]
    wrong = [death(2021, "I10", None, 0), death(2021, "I10", None, 0), death(2022, "J18", "j", 7)]
    right = [death(2021, "I10", "a", 3), death(2021, "I10", "a", 3), death(2021, "B20", None, 1)]
    categories = spark.createDataFrame([("I10", "c1"), ("R99", "c2"), ("B20", "c3"), ("J18", "c4")], schemas.CAUSE_CATEGORIES)
    table = lambda rows: spark.createDataFrame(rows, schemas.DEATH_RECORDS)
    folder = str(tmp_path / "deaths")
    revision.write_revisable_deaths(table(old + wrong), categories, folder)
    before = rows_of(revision.read_revisable_deaths(spark, folder))
    assert before == rows_of(build_deaths(table(old + wrong), categories))
    assert (2019, 2, "A00", "c1", "femenino", "0 a 14", 5) in before
    untouched = os.stat(f"{folder}/facts/anio=2019").st_mtime_ns
    for _ in range(2):
        revision.revise_deaths(table(right + old), categories, folder, [2021, 2022])
        after = revision.read_revisable_deaths(spark, folder)
        assert after.schema == schemas.DEATHS
        assert rows_of(after) == rows_of(build_deaths(table(old + right), categories))
    assert (2019, 2, "I10", "c1", "femenino", "0 a 14", 5) in rows_of(after)
    assert (2020, 2, "A00", "c3", "femenino", "0 a 14", 4) in rows_of(after)
    assert os.stat(f"{folder}/facts/anio=2019").st_mtime_ns == untouched


def test_curated_tables_survive_csv_in_order(spark, tmp_path):
    raw = tmp_path / "raw"
    odd = ' coma, "comillas"\r\nlínea\rotra\n '
    tables = {
        "census_grid": spark.createDataFrame([], schemas.CENSUS_GRID),
        "population_estimates": spark.createDataFrame([], schemas.POPULATION_ESTIMATES),
        "health_facilities": spark.createDataFrame(
            [(1, odd, 6, 7, "", "l", "d", "Mixta", None), (2, None, None, 7, odd, None, None, None, None)], schemas.HEALTH_FACILITIES),
        "death_records": spark.createDataFrame(
            [death(2020, code, text) for code, text in (("Z99", None), ("B20", odd), ("C30", None), ("I10", "x"))], schemas.DEATH_RECORDS),
        "cause_categories": spark.createDataFrame([(c, c.lower()) for c in ("Z99", "B20", "C30", "I10")], schemas.CAUSE_CATEGORIES),
    }
    for name, table in tables.items():
        table.write.parquet(str(raw / f"{name}.parquet"))
    out = tmp_path / "out"
    report = {(r.tabla, r.columna): (r.filas, r.con_valor, r.distintos) for r in
              jobs.curated_tables_as_csv(spark, str(raw), str(out)).collect()}
    assert {t for t, _ in report} == {*schemas.CURATED_TABLES}
    assert report["deaths", "codigo_defuncion"] == (4, 4, 3) and report["facilities", "nombre"] == (2, 1, 1)
    assert report["departments", "nombre"] == (1, 0, 0) and report["census", "edad"] == (0, 0, 0)
    lines = "".join(open(p, encoding="utf-8", newline="").read().split("\n", 1)[1]
                    for p in sorted((out / "deaths").glob("part-*.csv"))).splitlines()
    assert [line.split(",")[3] for line in lines] == ["b20", "c30", "i10", "z99"]
    back = read_csv(spark, str(out / "facilities"), schemas.FACILITIES).where("id = 1").first()
    assert back.nombre == odd
    causes = {r.codigo: r.clasificacion for r in read_csv(spark, str(out / "causes"), schemas.CAUSES).collect()}
    assert causes == {"A00": "Sin Información", "B20": odd, "I10": "x"}


def test_reports_from_files_equal_those_from_tables(spark, small_dir, tmp_path):
    from padron.sources.csv import write_csv
    from padron.sources.tables import read_raw

    raw = lambda name: read_raw(spark, small_dir, name)
    wb.write_workbooks(raw("census_grid"), str(tmp_path / "censo"))
    wb.write_table_workbooks(raw("health_facilities"), str(tmp_path / "registro"), 2)
    for name in ("death_records", "cause_categories"):
        write_csv(raw(name), str(tmp_path / name))
    part = next((tmp_path / "death_records").glob("part-*.csv"))
    part.rename(part.with_name("_def #1.csv"))
    (tmp_path / "death_records" / f".{part.name}.crc").unlink()
    found = jobs.reports_from_files(spark, *(str(tmp_path / x) for x in ("censo", "registro", "death_records", "cause_categories")))
    assert rows_of(found) == rows_of(jobs.reports_from_published_tables(spark, small_dir))


def test_jobs_start_from_the_command_line():
    assert run.find_job("publish_curated_tables") is jobs.publish_curated_tables
    assert run.find_job("reports_from_files") is jobs.reports_from_files
    assert run.find_job("coverage_by_age_band") is run.coverage_by_age_band
    assert [run.find_job(x) for x in ("run_sql", "publish_all", "main", "read_raw", "nothing", "death_year_revision")] == [None] * 6
