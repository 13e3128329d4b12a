"""Sheet structure, audits and whole jobs over one small folder of inputs, worked out by hand.

All rows are made up for the tests.
"""

import pytest

from padron import jobs, run, schemas

A, B = "censo2022/a.xlsx", "censo2010/b.xlsx"
MERGED, OLD = "Obra social o prepaga (incluye PAMI)", "Prepaga a través de obra social"
ICU, LOW = "Alto riesgo con terapia intensiva", "Bajo riesgo"

GRID = {
    A: [(14, "AREA # 02", "Caba"), (17, MERGED, "Edad"), (18, None, "5", "10", "20"), (19, None, "Total", "10", "20"),
        (20, "Sin cobertura", "Edad"), (21, None, "80", "3", "-"), (22, None, " TOTAL ", "4", "0"),
        (23, "AREA # 96", "Isla"), (27, None, "5", "1", "1"), (28, None, "total", None, "1")],
    B: [(14, "AREA # 02", "Caba"), (17, OLD, "Edad"), (18, None, "5", "7", "8"), (19, None, "Total", "7", "8")],
}
DEATHS = [
    (2010, 2, '"Ciudad"', "I21", '"Infarto"', "femenino", "0 a 14", 10),
    (2022, 2, '"Ciudad"', "I21", "Infarto", "femenino", "0 a 14", 25),
    (2022, 6, "Sur", "J18", "Neumonía", "masculino", None, 4),
    (2022, 98, None, "R99", None, "masculino", "75 o más", 3),
    (2022, 6, "Sur", "R99", "Mal definida", "masculino", "75 o más", 1),
    (2022, 6, "Sur", "Z00", "Otra", "masculino", "0 a 14", None),
    (2022, 6, "Sur", "Z00", "Otra", "masculino", "0 a 14", 7),
]
CATEGORIES = [("I21", "Circulatorias"), ("J18", "Respiratorias"), ("J18", "Infecciosas"), ("R99", None), ("B20 ", "Infecciosas")]
FACILITIES = [
    (1, "A", 6, 270, "Norte", "l", "d", "Mixta", ICU), (1, "A", 6, 270, "Norte", "l", "d", "Mixta", ICU),
    (1, "A bis", 6, 270, "Norte", "l", "d", "Mixta", LOW), (2, "B", 62, 70, "Oeste", "l", "d", "Privado", LOW),
    (3, "C", 6, 271, "Norte", "l", "d", None, ICU), (4, "D", None, 5, "Este", "l", "d", "Mixta", ICU),
    (5, "E", 62, 70, "Oeste", "l", "d", "Privado", ICU),
]

EXPECTED = {
    "census_sections": [(A, 14, 2, "Caba", 1), (A, 23, 96, "Isla", 2), (B, 14, 2, "Caba", 1)],
    "census_section_rows": [(A, r, 14, 2) for r in (14, 17, 18, 19, 20, 21, 22)] + [(A, r, 23, 96) for r in (23, 27, 28)]
                           + [(B, r, 14, 2) for r in (14, 17, 18, 19)],
    "census_block_rows": [
        (A, 17, 2, 0, "label", False), (A, 18, 2, 0, "data", True), (A, 19, 2, 0, "terminator", False),
        (A, 20, 2, 1, "label", False), (A, 21, 2, 1, "data", True), (A, 22, 2, 1, "terminator", False),
        (A, 27, 96, 0, "data", True), (A, 28, 96, 0, "terminator", False),
        (B, 17, 2, 0, "label", False), (B, 18, 2, 0, "data", True), (B, 19, 2, 0, "terminator", False)],
    "census_block_labels": [(A, 0, 2022, MERGED), (A, 1, 2022, "Sin cobertura"), (B, 0, 2010, OLD)],
    "census_total_row_check": [(A, 2, 0, 10, 10, 20, 20, True), (A, 2, 1, 4, 3, 0, 0, False), (A, 96, 0, None, 1, 1, 1, False),
                               (B, 2, 0, 7, 7, 8, 8, True)],
    "census_label_inventory": [(2010, 0, OLD, 1, MERGED), (2022, 0, MERGED, 1, MERGED), (2022, 1, "Sin cobertura", 1, "Sin cobertura")],
    "census_jurisdictions_unmatched": [(2022, 96, 2)],
    "jurisdiction_names_compare": [(2, "Ciudad", False, True), (2, "Ciudad Autónoma de Buenos Aires", True, False),
                                   (6, "Sur", False, True), (96, "Isla", True, False)],
    "icu_facilities_unmatched": [(4, "D", None, "sin_clave"), (5, "E", "62070", "sin_jurisdiccion")],
    "department_key_collisions": [("6270", 2, 5)],
    "department_names_with_several_ids": [(6, "Norte", 2)],
    "repeated_facility_ids": [(1, 3, 2)],
    "funding_origin_inventory": [("origen", "Mixta", 4, True), ("origen", "Privado", 2, False), ("origen", None, 1, False),
                                 ("tipologia", ICU, 5, True), ("tipologia", LOW, 2, False)],
    "undescribed_cause_codes": [("R99", 1, 2)],
    "quoted_values": [("clasificacion", '"Infarto"', "Infarto", 1), ("nombre", '"Ciudad"', "Ciudad", 2)],
    "uncategorized_death_codes": [("Z00", 2, 7)],
    "cause_code_conflicts": [("J18", 2, 2)],
    "death_category_count": [(4,)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("inputs")
    grid = [(book, "Cuadro", 0, r, [None, *cells, *[None] * (4 - len(cells))]) for book, rows in GRID.items() for r, *cells in rows]
    grid += [(A, "Cuadro", 0, 2, ["AREA # 50", None, "Total", None, None]), (A, "Notas", 1, 14, [None, "AREA # 99", "Total", None, None])]
    tables = {"census_grid": grid, "death_records": DEATHS, "cause_categories": CATEGORIES, "health_facilities": FACILITIES}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.RAW_TABLES[name]).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_worked_by_hand(spark, folder, name):
    assert rows(getattr(run, name)(spark, folder)) == sorted(EXPECTED[name], key=repr)


def test_census_jobs(spark, folder, tmp_path):
    report = jobs.census_coverage_job(spark, folder, str(tmp_path / "a"))
    assert list(map(tuple, report.collect())) == [("Ciudad", "0 a 14", 15, 0, 30, 0), ("Ciudad", "75 o más", 0, 0, 0, 3)]
    census = [(2010, 2, "Mujer", 5, MERGED, 8), (2010, 2, "Varón", 5, MERGED, 7), (2022, 2, "Mujer", 5, MERGED, 20),
              (2022, 2, "Varón", 5, MERGED, 10), (2022, 2, "Mujer", 80, "Sin cobertura", 0), (2022, 2, "Varón", 80, "Sin cobertura", 3),
              (2022, 96, "Mujer", 5, MERGED, 1), (2022, 96, "Varón", 5, MERGED, 1)]
    assert rows(spark.read.parquet(str(tmp_path / "a" / "census"))) == sorted(census, key=repr)
    report = jobs.census_population_job(spark, folder, str(tmp_path / "b"))
    assert rows(report) == [("Ciudad", 15, 33)]
    assert rows(spark.read.parquet(str(tmp_path / "b" / "population_by_province"))) == [(2010, "Ciudad", 15), (2022, "Ciudad", 33)]
    assert rows(spark.read.parquet(str(tmp_path / "b" / "provinces"))) == [(2, "Ciudad"), (6, "Sur")]


def test_facility_job(spark, folder, tmp_path):
    report = jobs.facility_icu_job(spark, folder, str(tmp_path), names=["Sur", "Norte"])
    assert list(map(tuple, report.collect())) == [("Sur", "estatal", 2), ("Sur", "privado", 1)]
    assert rows(spark.read.parquet(str(tmp_path / "icu_selected_provinces"))) == [("Sur", "estatal", 2), ("Sur", "privado", 1)]
    assert rows(spark.read.parquet(str(tmp_path / "departments"))) == [("06270", 6, "Norte"), ("06271", 6, "Norte"), ("62070", 62, "Oeste")]
    assert spark.read.parquet(str(tmp_path / "facilities")).count() == len(FACILITIES)


def test_cause_change_job(spark, folder, tmp_path):
    report = jobs.death_cause_change_job(spark, folder, str(tmp_path))
    assert list(map(tuple, report.collect())) == [("Infarto", 10, 25, 15), ("Neumonía", 0, 8, 8), ("Sin Información", 0, 4, 4)]
    causes = [("A00", "Sin Información"), ("I21", "Infarto"), ("J18", "Neumonía"), ("R99", "Mal definida"), ("Z00", "Otra")]
    assert rows(spark.read.parquet(str(tmp_path / "causes"))) == causes
    facts = spark.read.parquet(str(tmp_path / "deaths")).select("anio", "provincia_id", "codigo_defuncion", "categoria_defuncion", "cantidad")
    assert rows(facts) == sorted([(2010, 2, "I21", "Circulatorias", 10), (2022, 2, "I21", "Circulatorias", 25), (2022, 6, "J18", "Infecciosas", 4),
                                  (2022, 6, "J18", "Respiratorias", 4), (2022, 99, "A00", None, 3), (2022, 6, "A00", None, 1)], key=repr)
