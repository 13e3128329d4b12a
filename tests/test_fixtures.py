"""Hand-worked inputs and outputs of the three jobs.

All rows are made up for the tests. The census grid covers omitted blank rows, ``-``
counts, terminators in other case and padding, a trailing block to ignore, labels that merge,
both sides of every age boundary and a last section without label rows.
"""

import csv
import io

import pytest

from padron import schemas
from padron.plans import census, deaths, facilities

CENSUS_GRID = """sheet,row_idx,c1,c2,c3,c4
2010,0,Título,,,
2010,14,AREA # 02,Caba,,
2010,17,Obra social (incluye PAMI),Edad,Varón,Mujer
2010,18,,14,10,20
2010,19,,15,5,-
2010,20,, Total,15,20
2010,21,Prepaga a través de obra social,Edad,,
2010,22,,14,1,2
2010,23,,Total,1,2
2010,24,Sin cobertura,Edad,,
2010,25,,75,3,4
2010,26,,TOTAL,3,4
2010,27,Resumen,Edad,,
2010,28,,14,11,22
2010,29,AREA # 06,Buenos Aires,,
2010,32,Obra social (incluye PAMI),Edad,Varón,Mujer
2010,33,,34,100,200
2010,34,,Total,100,200
2010,35,Prepaga a través de obra social,Edad,,
2010,36,,35,-,7
2010,37,,Total,-,7
2010,38,Sin cobertura,Edad,,
2010,39,,74,30,40
2010,40,,Total,30,40
2022,14,AREA # 02,Caba,,
2022,17,Obra social o prepaga (incluye PAMI),Edad,Varón,Mujer
2022,18,,14,12,24
2022,19,,Total,12,24
2022,20,Programas o planes estatales de salud,Edad,,
2022,21,,14,1,1
2022,22,,Total,1,1
2022,23,Sin cobertura,Edad,,
2022,24,,75,2,-
2022,25,,Total,2,-
2022,26,AREA # 06,Buenos Aires,,
2022,30,,54,110,210
2022,31,,Total,110,210
2022,33,,55,5,6
2022,34,,Total,5,6
2022,36,,74,20,25
2022,37,,Total,20,25
"""

RAW_FACILITIES = """establecimiento_id,establecimiento_nombre,provincia_id,departamento_id,departamento_nombre,origen_financiamiento,tipologia_nombre
1,Hospital A,2,1,COMUNA 1,Municipal,Alto riesgo con terapia intensiva
2,Clínica B,2,1,COMUNA 1,Privado,Alto riesgo con terapia intensiva especializada
3,Hospital C,6,270,EZEIZA,Mixta,Alto riesgo con terapia intensiva
4,Centro D,62,70,PILCANIYEU,Municipal,Bajo riesgo
5,Hospital E,82,84,ROSARIO,Provincial,Alto riesgo con terapia intensiva
6,Sanatorio F,82,84,ROSARIO,,Alto riesgo con terapia intensiva
7,Posta G,2,10,COMUNA 10,FFAA/Seguridad,
"""

RAW_DEATHS = '''anio,jurisdiccion_de_residencia_id,jurisdicion_residencia_nombre,cie10_causa_id,cie10_clasificacion,Sexo,grupo_edad,cantidad
2010,2,Ciudad Autónoma de Buenos Aires,I21,Infarto,masculino,55 a 74,10
2022,6,"""Buenos Aires""",I21,Infarto,femenino,55 a 74,25
2010,62,Río Negro,J18,"""Neumonía""",femenino,0 a 14,8
2015,82,Santa Fe,J18,Neumonía,masculino,75 o más,26
2022,98,,C50,Tumor de mama,femenino,35 a 54,4
2022,99,Sin Información,R99,,masculino,15 a 34,3
2010,6,Buenos Aires,V89,Accidente,masculino,15 a 34,2
2010,6,Buenos Aires,Z00,Sin categoría,masculino,15 a 34,7
'''

CATEGORIES = """codigo_def,categorias
I21,Circulatorio
J18,Respiratorio
C50,Tumores
R99,Mal definidas
V89,Externas
"""


def _records(text):
    return list(csv.DictReader(io.StringIO(text)))


def _typed(value, kind):
    if value == "":
        return None
    return int(value) if kind in ("integer", "long") else value


def frame(spark, text, schema):
    rows = [tuple(_typed(r[f.name], f.dataType.typeName()) for f in schema.fields)
            for r in _records(text)]
    return spark.createDataFrame(rows, schema)


def grid_frame(spark):
    rows = []
    for r in _records(CENSUS_GRID):
        cells = [None] + [r[c] or None for c in ("c1", "c2", "c3", "c4")]
        rows.append((f"censo{r['sheet']}/tabulado.xlsx", "Cuadro", 0, int(r["row_idx"]), cells))
    return spark.createDataFrame(rows, schemas.CENSUS_GRID)


THREE_BLOCKS = {"blocks_by_year": {}, "default_blocks": 3}


@pytest.fixture(scope="module")
def raw_deaths(spark):
    return frame(spark, RAW_DEATHS, schemas.DEATH_RECORDS)


@pytest.fixture(scope="module")
def provinces(raw_deaths):
    return deaths.provinces_from_deaths(raw_deaths)


def test_flatten_census_rows(spark):
    flat = census.flatten_census(grid_frame(spark), **THREE_BLOCKS)
    assert flat.count() == 26
    assert flat.columns == ["path", "row_idx", "sexo", "anio", "provincia", "edad",
                            "cobertura_medica", "cantidad"]
    # The last 2022 section has no label rows: labels come from the first section.
    labels = {r.cobertura_medica for r in flat.where("anio = 2022 AND provincia = 6").collect()}
    assert labels == {"Obra social o prepaga (incluye PAMI)",
                      "Programas o planes estatales de salud", "Sin cobertura"}
    # The trailing block (label Resumen) is not a coverage category.
    assert flat.where("cobertura_medica = 'Resumen'").count() == 0


def test_build_census_merges_and_keeps_totals(spark):
    flat = census.flatten_census(grid_frame(spark), **THREE_BLOCKS)
    table = census.build_census(flat)
    assert table.count() == 24
    assert table.agg({"cantidad": "sum"}).first()[0] == 838
    assert table.agg({"cantidad": "sum"}).first()[0] == flat.agg({"cantidad": "sum"}).first()[0]
    assert table.where("cobertura_medica = 'Obra social (incluye PAMI)'").count() == 0


def test_provinces_from_census_spells_out_alias(spark):
    rows = census.provinces_from_census(grid_frame(spark)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(2, "Ciudad Autónoma de Buenos Aires"), (6, "Buenos Aires")]


def test_coverage_by_age_band(spark, provinces):
    table = census.build_census(census.flatten_census(grid_frame(spark), **THREE_BLOCKS))
    rows = [tuple(r) for r in census.coverage_by_age_band(table, provinces).collect()]
    assert rows == [
        ("Buenos Aires", "15 a 34", 300, 0, 0, 0),
        ("Buenos Aires", "35 a 54", 7, 0, 320, 0),
        ("Buenos Aires", "55 a 74", 0, 70, 11, 45),
        ("Ciudad Autónoma de Buenos Aires", "0 a 14", 33, 0, 38, 0),
        ("Ciudad Autónoma de Buenos Aires", "15 a 34", 5, 0, 0, 0),
        ("Ciudad Autónoma de Buenos Aires", "75 o más", 0, 7, 0, 2),
    ]


def test_population_comparison(spark, provinces):
    table = census.build_census(census.flatten_census(grid_frame(spark), **THREE_BLOCKS))
    population = census.population_by_province(table, provinces)
    rows = [tuple(r) for r in census.population_comparison(population).collect()]
    assert rows == [("Buenos Aires", 377, 376), ("Ciudad Autónoma de Buenos Aires", 45, 40)]


def test_coverage_totals_equal_population(spark, provinces):
    table = census.build_census(census.flatten_census(grid_frame(spark), **THREE_BLOCKS))
    coverage = census.coverage_by_age_band(table, provinces)
    by_name = {}
    for r in coverage.collect():
        by_name[r[0]] = by_name.get(r[0], 0) + sum(r[2:])
    population = census.population_by_province(table, provinces)
    totals = {}
    for r in population.collect():
        totals[r.nombre] = totals.get(r.nombre, 0) + r.cantidad_habitantes
    assert by_name == totals


def test_icu_by_funding_padded_keys(spark, provinces):
    raw = frame(spark, RAW_FACILITIES, _facility_schema())
    fac = facilities.build_facilities(raw)
    depts = facilities.build_departments(raw)
    assert depts.count() == 5
    rows = [tuple(r) for r in facilities.icu_by_funding(fac, depts, provinces).collect()]
    expected = [("Buenos Aires", "estatal", 1),
                ("Ciudad Autónoma de Buenos Aires", "estatal", 1),
                ("Ciudad Autónoma de Buenos Aires", "privado", 1),
                ("Santa Fe", "privado", 2)]
    assert rows == expected
    selected = facilities.icu_selected_provinces(
        facilities.icu_by_funding(fac, depts, provinces))
    assert [tuple(r) for r in selected.collect()] == expected


def test_icu_by_funding_unpadded_keys_double_counts(spark, provinces):
    raw = frame(spark, RAW_FACILITIES, _facility_schema())
    fac = facilities.build_facilities(raw, widths=None)
    depts = facilities.build_departments(raw, widths=None)
    report = facilities.icu_by_funding(fac, depts, provinces)
    rows = [tuple(r) for r in report.collect()]
    assert ("Río Negro", "estatal", 1) in rows
    selected = [tuple(r) for r in facilities.icu_selected_provinces(report).collect()]
    assert ("Río Negro", "estatal", 1) not in selected and len(selected) == 4


def test_build_facilities_flags_never_null(spark):
    raw = frame(spark, RAW_FACILITIES, _facility_schema())
    rows = {r.id: r for r in facilities.build_facilities(raw).collect()}
    assert rows[3].id_departamento == "06270" and rows[4].id_departamento == "62070"
    assert rows[6].es_publico is False and rows[7].terapia_intensiva is False
    assert rows[7].es_publico is True and rows[5].es_publico is False


def test_build_deaths(spark, raw_deaths):
    cats = frame(spark, CATEGORIES, schemas.CAUSE_CATEGORIES)
    facts = deaths.build_deaths(raw_deaths, cats)
    rows = facts.collect()
    assert len(rows) == 7
    assert {r.codigo_defuncion for r in rows} == {"I21", "J18", "C50", "A00", "V89"}
    assert sum(1 for r in rows if r.provincia_id == 99) == 2
    # The category stays that of the original code.
    assert [r.categoria_defuncion for r in rows if r.codigo_defuncion == "A00"] == ["Mal definidas"]


def test_build_causes_and_provinces(spark, raw_deaths):
    codes = [r.codigo for r in deaths.build_causes(raw_deaths).collect()]
    assert codes == ["A00", "C50", "I21", "J18", "V89", "Z00"]
    ids = [r.id for r in deaths.provinces_from_deaths(raw_deaths).collect()]
    assert ids == [2, 6, 62, 82, 99]


def test_cause_change(spark, raw_deaths):
    cats = frame(spark, CATEGORIES, schemas.CAUSE_CATEGORIES)
    facts = deaths.build_deaths(raw_deaths, cats)
    change = deaths.cause_change(deaths.deaths_by_cause_periods(facts, deaths.build_causes(raw_deaths)))
    assert [tuple(r) for r in change.collect()] == [
        ("Infarto", 10, 25, 15),
        ("Tumor de mama", 0, 4, 4),
        ("Sin Información", 0, 3, 3),
        ("Accidente", 2, 0, -2),
        ("Neumonía", 8, 0, -8),
    ]


def test_death_series_by_tier_ranks_by_peak(spark, raw_deaths):
    cats = frame(spark, CATEGORIES, schemas.CAUSE_CATEGORIES)
    series = deaths.deaths_by_category_year(deaths.build_deaths(raw_deaths, cats))
    rows = sorted(tuple(r) for r in deaths.death_series_by_tier(series).collect())
    assert rows == sorted([
        (2010, "Respiratorio", 8, 1, 1),
        (2015, "Respiratorio", 26, 1, 1),
        (2010, "Circulatorio", 10, 2, 1),
        (2022, "Circulatorio", 25, 2, 1),
        (2022, "Tumores", 4, 3, 2),
        (2022, "Mal definidas", 3, 4, 2),
        (2010, "Externas", 2, 5, 2),
    ])
    tier_one = [tuple(r) for r in deaths.tier_series(series, 1).collect()]
    assert tier_one == [(2010, "Circulatorio", 10), (2022, "Circulatorio", 25),
                        (2010, "Respiratorio", 8), (2015, "Respiratorio", 26)]


def test_leading_causes_keep_ties_and_shares(spark):
    schema = "anio int, sexo string, grupo_edad string, categoria_defuncion string, cantidad bigint"
    facts = spark.createDataFrame([
        (2010, "Varón", None, "Circulatorio", 3), (2010, "Varón", None, "Circulatorio", 3),
        (2010, "Varón", None, "Tumores", 2), (2010, "Varón", None, None, 2),
        (2010, "Varón", None, "Externas", None), (2010, "Varón", None, "Respiratorio", 0),
        (2022, None, "0-14", "Externas", 1)], schema)
    first = (2010, "Varón", None, "Circulatorio", 1, 6, 0.6)
    tied = [(2010, "Varón", None, "Tumores", 2, 2, 0.2), (2010, "Varón", None, None, 2, 2, 0.2)]
    last = (2022, None, "0-14", "Externas", 1, 1, 1.0)
    rows = lambda k: [tuple(r) for r in deaths.leading_causes_of_death(facts, k).collect()]
    assert rows(1) == [first, last]
    assert rows(2) == rows(5) == [first, *tied, last]


def _facility_schema():
    from pyspark.sql.types import StructType
    keep = ["establecimiento_id", "establecimiento_nombre", "provincia_id", "departamento_id",
            "departamento_nombre", "origen_financiamiento", "tipologia_nombre"]
    return StructType([f for f in schemas.HEALTH_FACILITIES.fields if f.name in keep])
