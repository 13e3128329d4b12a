"""Hand-worked inputs of the rate and breakdown reports, with a jurisdiction of zero
population, one without census counts, a null count and a null coverage label."""

from pyspark.sql import Row

from padron import schemas
from padron.plans import census, deaths, rates

COVERED = "Programas o planes estatales de salud"


def _census(spark):
    rows = [
        (2010, 2, "Varón", 1, COVERED, 30),
        (2010, 2, "Mujer", 1, "No tiene obra social, prepaga ni plan estatal", 10),
        (2010, 2, "Mujer", 2, None, 10),
        (2022, 2, "Varón", 1, COVERED, 50),
        (2010, 6, "Varón", 1, COVERED, 0),
        (2010, 7, "Varón", 1, "No tiene obra social, prepaga ni plan estatal", None),
        (2001, 2, "Varón", 1, COVERED, 999),
    ]
    return spark.createDataFrame(rows, schemas.CENSUS)


def _provinces(spark):
    return spark.createDataFrame([(2, "Norte"), (6, "Sur"), (7, "Este"), (8, "Oeste")],
                                 schemas.PROVINCES)


def _deaths(spark):
    rows = [
        (2010, 2, "I10", "Circulatorio", "1", "01", 3),
        (2010, 2, "J18", "Respiratorio", "2", "02", 1),
        (2022, 2, "I10", "Circulatorio", "1", "01", 5),
        (2010, 6, "I10", "Circulatorio", "1", "01", 2),
        (2010, 8, "I10", "Circulatorio", "1", "01", 4),
        (2015, 2, "I10", "Circulatorio", "1", "01", 7),
    ]
    return spark.createDataFrame(rows, schemas.DEATHS)


def test_coverage_share(spark):
    out = rates.coverage_share_by_province(_census(spark), _provinces(spark)).collect()
    assert out == [
        Row(anio=2001, nombre="Norte", habitantes=999, sin_cobertura=0,
            proporcion_sin_cobertura=0.0),
        Row(anio=2010, nombre="Este", habitantes=None, sin_cobertura=None,
            proporcion_sin_cobertura=None),
        Row(anio=2010, nombre="Norte", habitantes=50, sin_cobertura=20,
            proporcion_sin_cobertura=0.4),
        Row(anio=2010, nombre="Sur", habitantes=0, sin_cobertura=0,
            proporcion_sin_cobertura=None),
        Row(anio=2022, nombre="Norte", habitantes=50, sin_cobertura=0,
            proporcion_sin_cobertura=0.0),
    ]


def test_coverage_share_by_age_band(spark):
    older = spark.createDataFrame([(2010, 2, "Mujer", 40, COVERED, 5)], schemas.CENSUS)
    out = rates.coverage_share_by_age_band(_census(spark).unionByName(older),
                                           _provinces(spark)).collect()
    assert out == [
        Row(anio=2001, nombre="Norte", Rango_etario="0 a 14", habitantes=999,
            sin_cobertura=0, proporcion_sin_cobertura=0.0),
        Row(anio=2010, nombre="Este", Rango_etario="0 a 14", habitantes=None,
            sin_cobertura=None, proporcion_sin_cobertura=None),
        Row(anio=2010, nombre="Norte", Rango_etario="0 a 14", habitantes=50,
            sin_cobertura=20, proporcion_sin_cobertura=0.4),
        Row(anio=2010, nombre="Norte", Rango_etario="35 a 54", habitantes=5,
            sin_cobertura=0, proporcion_sin_cobertura=0.0),
        Row(anio=2010, nombre="Sur", Rango_etario="0 a 14", habitantes=0,
            sin_cobertura=0, proporcion_sin_cobertura=None),
        Row(anio=2022, nombre="Norte", Rango_etario="0 a 14", habitantes=50,
            sin_cobertura=0, proporcion_sin_cobertura=0.0),
    ]


def test_coverage_share_change(spark):
    later = spark.createDataFrame(
        [(2022, 2, "Mujer", 3, "No tiene obra social, prepaga ni plan estatal", 50),
         (2022, 6, "Varón", 3, COVERED, 10)], schemas.CENSUS)
    out = rates.coverage_share_change(_census(spark).unionByName(later),
                                      _provinces(spark)).collect()
    # Norte goes from 20 of 50 to 50 of 100 without coverage; Sur has no 2010 share (no
    # inhabitants); Este has no count at all; the 2001 census is left out.
    assert out == [
        Row(nombre="Norte", proporcion_sin_cobertura_2010=0.4,
            proporcion_sin_cobertura_2022=0.5, cambio=0.5 - 0.4),
        Row(nombre="Este", proporcion_sin_cobertura_2010=None,
            proporcion_sin_cobertura_2022=None, cambio=None),
        Row(nombre="Sur", proporcion_sin_cobertura_2010=None,
            proporcion_sin_cobertura_2022=0.0, cambio=None),
    ]


def test_death_rate(spark):
    out = rates.death_rate_by_province(_deaths(spark), _census(spark),
                                       _provinces(spark)).collect()
    assert out == [
        Row(anio=2010, nombre="Este", defunciones=0, habitantes=None, tasa=None),
        Row(anio=2010, nombre="Norte", defunciones=4, habitantes=50, tasa=8000.0),
        Row(anio=2010, nombre="Sur", defunciones=2, habitantes=0, tasa=None),
        Row(anio=2022, nombre="Norte", defunciones=5, habitantes=50, tasa=10000.0),
    ]


def test_rates_count_every_recorded_death_once(spark):
    raw = spark.createDataFrame(
        [(2010, 2, "Norte", code, None, "masculino", "0 a 14", n)
         for code, n in (("X99", 4), ("I10", 3), ("I10", 2))], schemas.DEATH_RECORDS)
    recorded = deaths.recorded_deaths(raw)  # no category table: codes without one count too
    out = rates.death_rate_by_province(recorded, _census(spark), _provinces(spark)).collect()
    assert [r.defunciones for r in out if (r.anio, r.nombre) == (2010, "Norte")] == [9]


def test_population_of_a_name_with_two_ids(spark):
    census_rows = [(2010, 2, "Varón", 1, COVERED, 200), (2010, 6, "Varón", 1, COVERED, 900)]
    names = spark.createDataFrame([(2, "Norte"), (6, "Norte")], schemas.PROVINCES)
    died = [(2010, 2, "I10", "Circulatorio", "1", "0 a 14", 1), (2010, 6, "J18", "Respiratorio", "1", "0 a 14", 1)]
    out = rates.death_rate_by_category(spark.createDataFrame(died, schemas.DEATHS),
                                       spark.createDataFrame(census_rows, schemas.CENSUS), names).collect()
    assert [(r.categoria_defuncion, r.habitantes) for r in out] == [("Circulatorio", 1100), ("Respiratorio", 1100)]


def _icu(spark):
    rows = [("Norte", "estatal", 2), ("Norte", "privado", 1), ("Sur", "privado", 3),
            ("Oeste", "estatal", 4)]
    return spark.createDataFrame(rows, "provincia string, financiamiento string, cantidad long")


def test_icu_per_inhabitant_defaults_to_later_census_year(spark):
    out = rates.icu_per_inhabitant(_icu(spark), _census(spark), _provinces(spark)).collect()
    # 2022 is the later compared census year; only Norte has inhabitants there.
    assert out == [
        Row(provincia="Norte", financiamiento="estatal", cantidad=2, anio_censo=2022,
            habitantes=50, tasa=4000.0),
        Row(provincia="Norte", financiamiento="privado", cantidad=1, anio_censo=2022,
            habitantes=50, tasa=2000.0),
        Row(provincia="Oeste", financiamiento="estatal", cantidad=4, anio_censo=None,
            habitantes=None, tasa=None),
        Row(provincia="Sur", financiamiento="privado", cantidad=3, anio_censo=None,
            habitantes=None, tasa=None),
    ]


def test_icu_per_inhabitant_given_year(spark):
    out = rates.icu_per_inhabitant(_icu(spark), _census(spark), _provinces(spark),
                                   year=2010).collect()
    by_name = {(r.provincia, r.financiamiento): (r.habitantes, r.tasa) for r in out}
    assert by_name == {
        ("Norte", "estatal"): (50, 4000.0),
        ("Norte", "privado"): (50, 2000.0),
        ("Sur", "privado"): (0, None),
        ("Oeste", "estatal"): (None, None),
    }


def test_coverage_by_sex(spark):
    out = census.coverage_by_sex(_census(spark), _provinces(spark)).collect()
    assert out == [
        Row(anio=2001, nombre="Norte", sexo="Varón", con_cobertura=999, sin_cobertura=0),
        Row(anio=2010, nombre="Este", sexo="Varón", con_cobertura=0, sin_cobertura=None),
        Row(anio=2010, nombre="Norte", sexo="Mujer", con_cobertura=0, sin_cobertura=20),
        Row(anio=2010, nombre="Norte", sexo="Varón", con_cobertura=30, sin_cobertura=0),
        Row(anio=2010, nombre="Sur", sexo="Varón", con_cobertura=0, sin_cobertura=0),
        Row(anio=2022, nombre="Norte", sexo="Varón", con_cobertura=50, sin_cobertura=0),
    ]


def test_coverage_by_age_band_and_sex(spark):
    out = census.coverage_by_age_band_and_sex(_census(spark), _provinces(spark)).collect()
    counts = [r[3:] for r in out]
    assert [tuple(r[:3]) for r in out] == [
        ("Este", "0 a 14", "Varón"), ("Norte", "0 a 14", "Mujer"),
        ("Norte", "0 a 14", "Varón"), ("Sur", "0 a 14", "Varón"),
    ]
    # 2010 with and without coverage, then 2022; the 2001 row adds nothing.
    assert [tuple(c) for c in counts] == [
        (0, None, 0, 0), (0, 20, 0, 0), (30, 0, 50, 0), (0, 0, 0, 0),
    ]


def test_coverage_change_by_age_band(spark):
    out = census.coverage_change_by_age_band(_census(spark), _provinces(spark)).collect()
    assert out == [
        Row(Provincia="Sur", Rango_etario="0 a 14", Habitantes_sin_cobertura_en_2010=0,
            Habitantes_sin_cobertura_en_2022=0, Cambio=0),
        Row(Provincia="Norte", Rango_etario="0 a 14", Habitantes_sin_cobertura_en_2010=20,
            Habitantes_sin_cobertura_en_2022=0, Cambio=-20),
        Row(Provincia="Este", Rango_etario="0 a 14", Habitantes_sin_cobertura_en_2010=None,
            Habitantes_sin_cobertura_en_2022=0, Cambio=None),
    ]


def test_death_share_by_category(spark):
    out = deaths.death_share_by_category(_deaths(spark), _provinces(spark)).collect()
    assert out == [
        Row(anio=2010, nombre="Norte", categoria_defuncion="Circulatorio", cantidad=3,
            proporcion=0.75),
        Row(anio=2010, nombre="Norte", categoria_defuncion="Respiratorio", cantidad=1,
            proporcion=0.25),
        Row(anio=2010, nombre="Oeste", categoria_defuncion="Circulatorio", cantidad=4,
            proporcion=1.0),
        Row(anio=2010, nombre="Sur", categoria_defuncion="Circulatorio", cantidad=2,
            proporcion=1.0),
        Row(anio=2015, nombre="Norte", categoria_defuncion="Circulatorio", cantidad=7,
            proporcion=1.0),
        Row(anio=2022, nombre="Norte", categoria_defuncion="Circulatorio", cantidad=5,
            proporcion=1.0),
    ]


def test_deaths_by_age_group_and_sex(spark):
    rows = [
        (2010, 2, "I10", "Circulatorio", "masculino", "75 o más", 3),
        (2010, 6, "J18", "Respiratorio", "masculino", "75 o más", 2),
        (2010, 2, "I10", "Circulatorio", None, "75 o más", 1),
        (2010, 2, "I10", "Circulatorio", "femenino", None, 4),
        (2022, 2, "I10", "Circulatorio", "femenino", "0 a 14", None),
    ]
    out = deaths.deaths_by_age_group_and_sex(
        spark.createDataFrame(rows, schemas.DEATHS)).collect()
    assert out == [
        Row(anio=2010, grupo_edad="75 o más", sexo="masculino", cantidad=5),
        Row(anio=2010, grupo_edad="75 o más", sexo=None, cantidad=1),
        Row(anio=2010, grupo_edad=None, sexo="femenino", cantidad=4),
        Row(anio=2022, grupo_edad="0 a 14", sexo="femenino", cantidad=None),
    ]


def test_death_rate_by_age_band(spark):
    rows = [
        (2010, 2, "I10", "Circulatorio", "masculino", "0 a 14", 3),
        (2010, 2, "I10", "Circulatorio", "femenino", "0 a 14", 2),
        (2010, 2, "I10", "Circulatorio", "femenino", "Sin especificar", 9),
        (2010, 2, "I10", "Circulatorio", "femenino", None, 9),
        (2010, 2, "I10", "Circulatorio", "femenino", "75 o más", 1),
        (2010, 6, "I10", "Circulatorio", "masculino", "0 a 14", 1),
        (2015, 2, "I10", "Circulatorio", "masculino", "0 a 14", 7),
    ]
    out = rates.death_rate_by_age_band(spark.createDataFrame(rows, schemas.DEATHS),
                                       _census(spark), _provinces(spark)).collect()
    # Only the "0 a 14" band has census inhabitants; a band without deaths has a rate of 0.
    assert out == [
        Row(anio=2010, nombre="Este", Rango_etario="0 a 14", defunciones=0, habitantes=None,
            tasa=None),
        Row(anio=2010, nombre="Norte", Rango_etario="0 a 14", defunciones=5, habitantes=50,
            tasa=10000.0),
        Row(anio=2010, nombre="Sur", Rango_etario="0 a 14", defunciones=1, habitantes=0,
            tasa=None),
        Row(anio=2022, nombre="Norte", Rango_etario="0 a 14", defunciones=0, habitantes=50,
            tasa=0.0),
    ]


def test_age_adjusted_death_rate(spark):
    import pytest

    other = "No tiene obra social, prepaga ni plan estatal"
    census_rows = [
        (2010, 2, "Varón", 1, COVERED, 100), (2010, 2, "Mujer", 80, other, 100),
        (2010, 6, "Varón", 1, COVERED, 300), (2010, 6, "Varón", 80, COVERED, 100),
        (2010, 7, "Mujer", 1, other, 100), (2010, 7, "Mujer", 80, other, 0),
    ]
    death_rows = [
        (2010, 2, "I10", "Circulatorio", "masculino", "0 a 14", 1),
        (2010, 2, "I10", "Circulatorio", "femenino", "75 o más", 10),
        (2010, 2, "I10", "Circulatorio", "femenino", "Sin especificar", 40),
        (2010, 6, "I10", "Circulatorio", "masculino", "0 a 14", 3),
        (2010, 6, "I10", "Circulatorio", "masculino", "75 o más", 5),
        (2015, 6, "I10", "Circulatorio", "masculino", "75 o más", 5),
    ]
    out = rates.age_adjusted_death_rate(spark.createDataFrame(death_rows, schemas.DEATHS),
                                        spark.createDataFrame(census_rows, schemas.CENSUS),
                                        _provinces(spark)).collect()
    # Standard 2010: 500 inhabitants aged 0-14 and 200 aged 75 or more, 700 in all.
    assert [(r.anio, r.nombre, r.defunciones, r.habitantes, r.tasa_bruta) for r in out] == [
        (2010, "Este", 0, 100, 0.0), (2010, "Norte", 11, 200, 5500.0), (2010, "Sur", 8, 400, 2000.0)]
    assert [r.tasa_ajustada for r in out] == pytest.approx(
        [0, 100000 * (0.01 * 500 + 0.1 * 200) / 700, 100000 * (0.01 * 500 + 0.05 * 200) / 700],
        abs=1e-6)


def test_deaths_by_province_year_merges_ids_of_one_name(spark):
    rows = [
        (2010, 2, "I10", "Circulatorio", "masculino", "0 a 14", 3),
        (2010, 6, "I10", "Circulatorio", "masculino", "0 a 14", 2),
        (2010, 9, "I10", "Circulatorio", "masculino", "0 a 14", 4),
        (2011, 2, "I10", "Circulatorio", "masculino", "0 a 14", None),
    ]
    names = spark.createDataFrame([(2, "Norte"), (6, "Norte"), (7, "Este")], schemas.PROVINCES)
    out = deaths.deaths_by_province_year(spark.createDataFrame(rows, schemas.DEATHS),
                                         names).collect()
    assert out == [Row(anio=2010, nombre="Norte", cantidad=5),
                   Row(anio=2011, nombre="Norte", cantidad=None)]


def test_facilities_by_department(spark):
    from padron.plans import facilities

    registry = spark.createDataFrame([
        (1, "Uno", "02001", True, True), (2, "Dos", "02001", False, True),
        (3, "Tres", "02001", False, False), (4, "Cuatro", "06010", True, False),
        (5, "Cinco", None, True, True), (6, "Seis", "09999", False, True),
    ], schemas.FACILITIES)
    depts = spark.createDataFrame([("02001", 2, "Capital"), ("02001", 2, "Capital Sur"),
                                   ("06010", 6, "Lago")], schemas.DEPARTMENTS)
    out = facilities.facilities_by_department(registry, depts, _provinces(spark)).collect()
    # The key with two names counts its facilities under each; null and unknown keys drop.
    assert out == [
        Row(provincia="Norte", id_departamento="02001", departamento="Capital",
            establecimientos=3, terapia_intensiva=2, publicos=1),
        Row(provincia="Norte", id_departamento="02001", departamento="Capital Sur",
            establecimientos=3, terapia_intensiva=2, publicos=1),
        Row(provincia="Sur", id_departamento="06010", departamento="Lago",
            establecimientos=1, terapia_intensiva=0, publicos=1),
    ]


def test_death_rate_by_category(spark):
    out = rates.death_rate_by_category(_deaths(spark), _census(spark),
                                       _provinces(spark)).collect()
    # Jurisdiction 8 has no census counts and 2015 is no census year.
    assert out == [
        Row(anio=2010, nombre="Norte", categoria_defuncion="Circulatorio", defunciones=3,
            habitantes=50, tasa=6000.0),
        Row(anio=2010, nombre="Norte", categoria_defuncion="Respiratorio", defunciones=1,
            habitantes=50, tasa=2000.0),
        Row(anio=2010, nombre="Sur", categoria_defuncion="Circulatorio", defunciones=2,
            habitantes=0, tasa=None),
        Row(anio=2022, nombre="Norte", categoria_defuncion="Circulatorio", defunciones=5,
            habitantes=50, tasa=10000.0),
    ]
