"""Rules that change results: malformed cells fail, quotes, keys, sentinels, ranking ties."""

import pytest
from pyspark.errors import PySparkException

from padron import schemas
from padron.functions import columns as C
from padron.operators.tables import rank_by_peak, split_halves
from padron.plans import census, deaths, facilities


def _grid(spark, rows):
    return spark.createDataFrame(
        [("censo2022/x.xlsx", "Cuadro", 0, r, cells) for r, cells in rows], schemas.CENSUS_GRID)


def _one_block(count):
    return [(14, [None, "AREA # 02", "Caba", None, None]),
            (17, [None, "Sin cobertura", "Edad", None, None]),
            (18, [None, None, "3", count, "1"]),
            (19, [None, None, "Total", count, "1"])]


@pytest.mark.parametrize("text,expected", [("-", 0), ("12.0", 12), ("7", 7), (" 5 ", 5)])
def test_count_cells(spark, text, expected):
    flat = census.flatten_census(_grid(spark, _one_block(text)))
    assert flat.where("sexo = 'Varón'").first().cantidad == expected


@pytest.mark.parametrize("parse", [C.parse_count, C.parse_int])
def test_cells_hold_whole_numbers(spark, parse):
    good = spark.createDataFrame([("12",), ("12.0",), (" 3 ",)], "c string")
    assert [r[0] for r in good.select(parse("c")).collect()] == [12, 12, 3]
    for bad in (None, "", "12.7", "x"):
        with pytest.raises(PySparkException, match="malformed"):
            spark.createDataFrame([(bad,)], "c string").select(parse("c")).collect()


def test_malformed_count_fails(spark):
    flat = census.flatten_census(_grid(spark, _one_block("doce")))
    with pytest.raises(PySparkException, match="malformed count"):
        flat.collect()


def test_only_first_sheet_is_read(spark):
    rows = _one_block("4")
    notes = [("censo2022/x.xlsx", "Notas", 1, 14, [None, "AREA # 99", "Total", "x", "y"]),
             ("censo2022/x.xlsx", "Notas", 1, 18, [None, None, "Total", "zz", "1"])]
    grid = _grid(spark, rows).unionByName(spark.createDataFrame(notes, schemas.CENSUS_GRID))
    assert census.flatten_census(grid).count() == 2
    assert [r.id for r in census.provinces_from_census(grid).collect()] == [2]


def test_terminator_padding_and_nbsp(spark):
    rows = [(14, [None, "AREA # 02", "Caba", None, None]),
            (17, [None, "A", "Edad", None, None]),
            (18, [None, None, "1", "1", "1"]),
            (19, [None, None, " TOTAL ", "1", "1"]),
            (20, [None, "B", "Edad", None, None]),
            (21, [None, None, "2", "2", "2"]),
            (22, [None, None, "\ttotal", "2", "2"])]
    flat = census.flatten_census(_grid(spark, rows))
    assert sorted((r.edad, r.cobertura_medica) for r in flat.where("sexo = 'Mujer'").collect()) \
        == [(1, "A"), (2, "B")]


def test_rows_out_of_order_and_marker_title_in_cell_zero(spark):
    rows = list(reversed(_one_block("4")))
    rows.append((0, ["AREA # 77 en el título", None, None, None, None]))
    flat = census.flatten_census(_grid(spark, rows).repartition(3))
    assert [tuple(r) for r in flat.select("provincia", "edad", "cantidad").collect()] \
        in ([(2, 3, 4), (2, 3, 1)], [(2, 3, 1), (2, 3, 4)])


@pytest.mark.parametrize("value,expected", [
    ('"Buenos Aires"', "Buenos Aires"), ('"', '"'), ('""', ""), ("a\"b", "a\"b"),
    ('"abierto', '"abierto'), (None, None), ("", ""), ('"dos" "partes"', 'dos" "partes'),
])
def test_strip_quotes(spark, value, expected):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(C.strip_quotes("v")).first()[0] == expected


def test_key_part_too_wide_fails(spark):
    df = spark.createDataFrame([(6, 1270)], "provincia_id int, departamento_id int")
    with pytest.raises(PySparkException, match="wider"):
        df.select(facilities.department_key()).collect()


def test_null_key_part_gives_null_key(spark):
    df = spark.createDataFrame([(6, None), (None, 3)], "provincia_id int, departamento_id int")
    assert [r[0] for r in df.select(facilities.department_key()).collect()] == [None, None]
    assert [r[0] for r in df.select(facilities.department_key(None)).collect()] == [None, None]


def test_sentinel_code_already_present_fails(spark):
    raw = spark.createDataFrame(
        [(2010, 2, "X", "A00", "Cólera", "masculino", "0 a 14", 1)], schemas.DEATH_RECORDS)
    with pytest.raises(PySparkException, match="unknown member"):
        deaths.build_causes(raw).collect()


def test_unknown_code_applies_to_code_not_category(spark):
    raw = spark.createDataFrame([
        (2010, 2, "X", "R99", None, "masculino", "0 a 14", 1),
        (2011, 2, "X", "R99", "Mal definida", "masculino", "0 a 14", 2),
        (2011, 98, None, "I21", "Infarto", "femenino", "0 a 14", 3),
    ], schemas.DEATH_RECORDS)
    cats = spark.createDataFrame([("R99", "R99"), ("I21", "Circulatorio")],
                                 schemas.CAUSE_CATEGORIES)
    rows = sorted(tuple(r) for r in deaths.build_deaths(raw, cats).collect())
    assert rows == [(2010, 2, "A00", "R99", "masculino", "0 a 14", 1),
                    (2011, 2, "A00", "R99", "masculino", "0 a 14", 2),
                    (2011, 99, "I21", "Circulatorio", "femenino", "0 a 14", 3)]


def test_code_listed_twice_doubles_rows_and_case_counts(spark):
    raw = spark.createDataFrame([
        (2010, 2, "X", "i21", "Infarto", "masculino", "0 a 14", 1),
        (2010, 2, "X", "I21", "Infarto", "masculino", "0 a 14", 5),
    ], schemas.DEATH_RECORDS)
    cats = spark.createDataFrame([("I21", "A"), ("I21", "B"), ("I21 ", "C")],
                                 schemas.CAUSE_CATEGORIES)
    rows = sorted(r.categoria_defuncion for r in deaths.build_deaths(raw, cats).collect())
    assert rows == ["A", "B"]


def test_halves_put_odd_member_in_lower_tier(spark):
    series = spark.createDataFrame([(2010, c, v) for c, v in
                                    [("a", 5), ("b", 4), ("c", 3), ("d", 2), ("e", 1)]],
                                   "anio int, categoria_defuncion string, cantidad bigint")
    tiers = split_halves(rank_by_peak(series, "categoria_defuncion", "cantidad"))
    assert [(r.categoria_defuncion, r.tier) for r in tiers.orderBy("rank").collect()] == \
        [("a", 1), ("b", 1), ("c", 2), ("d", 2), ("e", 2)]


def test_peak_ties_by_name_with_null_last(spark):
    series = spark.createDataFrame([(2010, None, 7), (2010, "b", 7), (2011, "a", 7), (2010, "a", 1)],
                                   "anio int, categoria_defuncion string, cantidad bigint")
    ranked = rank_by_peak(series, "categoria_defuncion", "cantidad")
    assert [(r.categoria_defuncion, r.rank) for r in ranked.orderBy("rank").collect()] == \
        [("a", 1), ("b", 2), (None, 3)]
    tier_two = deaths.tier_series(series, 2).collect()
    assert [(r.anio, r.categoria_defuncion) for r in tier_two] == [(2010, "b"), (2010, None)]


def test_age_bands_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in (0, 14, 15, 34, 35, 54, 55, 74, 75, 100)] + [(None,)],
                               "edad int")
    bands = [r[0] for r in df.select(C.band_values("edad")).collect()]
    assert bands == ["0 a 14", "0 a 14", "15 a 34", "15 a 34", "35 a 54", "35 a 54",
                     "55 a 74", "55 a 74", "75 o más", "75 o más", None]


def test_membership_flag_null_is_false(spark):
    df = spark.createDataFrame([("Mixta",), ("mixta",), ("Mixta ",), (None,)], "o string")
    assert [r[0] for r in df.select(C.membership_flag("o", ["Mixta"])).collect()] == \
        [True, False, False, False]


def test_token_as_int_unicode_spaces(spark):
    df = spark.createDataFrame([("AREA # 06",), ("AREA #  14",), (" AREA  #  02 ",)], "c string")
    assert [r[0] for r in df.select(C.token_as_int("c", 2)).collect()] == [6, 14, 2]


def test_population_comparison_keeps_other_years(spark):
    population = spark.createDataFrame([(2010, "A", 5), (2001, "B", 3), (2022, "A", 7)],
                                       "anio int, nombre string, cantidad_habitantes bigint")
    rows = [tuple(r) for r in census.population_comparison(population).collect()]
    assert rows == [("A", 5, 7), ("B", None, None)]


def test_empty_census_year_gives_zero_columns(spark):
    table = spark.createDataFrame([(2010, 2, "Mujer", 20, "Sin cobertura", 4)], schemas.CENSUS)
    provinces = spark.createDataFrame([(2, "Caba"), (2, "CABA")], schemas.PROVINCES)
    rows = sorted(tuple(r) for r in census.coverage_by_age_band(table, provinces).collect())
    assert rows == [("CABA", "15 a 34", 0, 4, 0, 0), ("Caba", "15 a 34", 0, 4, 0, 0)]
