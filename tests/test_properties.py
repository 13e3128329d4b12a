"""Properties of the census and rate reports: the breakdowns keep the population of
generated curated rows, direct age standardisation of equal band rates gives the crude rate,
and flattening does not depend on how the grid rows are partitioned or ordered."""

import os
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from padron import defaults, schemas
from padron.plans import census, rates

LABELS = ["Obra social o prepaga (incluye PAMI)", "Programas o planes estatales de salud",
          "No tiene obra social, prepaga ni plan estatal", None]
NAMES = [(2, "Norte"), (6, "Sur"), (7, "Norte")]

census_row = st.tuples(
    st.sampled_from([2010, 2022]),
    st.sampled_from([2, 6, 7, 8]),
    st.sampled_from(["Varón", "Mujer"]),
    st.one_of(st.none(), st.integers(0, 110)),
    st.sampled_from(LABELS),
    st.one_of(st.none(), st.integers(0, 10_000)),
)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.too_slow])


def _population(rows):
    """Expected inhabitants per (year, name), by brute force over the generated rows."""
    ids = defaultdict(list)
    for pid, name in NAMES:
        ids[pid].append(name)
    total = defaultdict(int)
    for anio, pid, _, _, _, cantidad in rows:
        for name in ids.get(pid, []):
            total[(anio, name)] += cantidad or 0
    return total


@SETTINGS
@given(st.lists(census_row, min_size=1, max_size=40))
def test_breakdowns_keep_the_population(spark, rows):
    table = spark.createDataFrame(rows, schemas.CENSUS)
    provinces = spark.createDataFrame(NAMES, schemas.PROVINCES)
    expected = _population(rows)

    by_sex = defaultdict(int)
    for r in census.coverage_by_sex(table, provinces).collect():
        by_sex[(r.anio, r.nombre)] += (r.con_cobertura or 0) + (r.sin_cobertura or 0)
    assert {k: v for k, v in by_sex.items() if v} == {k: v for k, v in expected.items() if v}

    by_band = defaultdict(int)
    for r in census.coverage_by_age_band(table, provinces).collect():
        for year in defaults.CENSUS_YEARS:
            by_band[(year, r.Provincia)] += ((r[f"Habitantes_con_cobertura_en_{year}"] or 0)
                                             + (r[f"Habitantes_sin_cobertura_en_{year}"] or 0))
    assert {k: v for k, v in by_band.items() if v} == {k: v for k, v in expected.items() if v}

    by_band_and_sex = defaultdict(int)
    for r in census.coverage_by_age_band_and_sex(table, provinces).collect():
        for year in defaults.CENSUS_YEARS:
            by_band_and_sex[(year, r.Provincia)] += (
                (r[f"Habitantes_con_cobertura_en_{year}"] or 0)
                + (r[f"Habitantes_sin_cobertura_en_{year}"] or 0))
    assert by_band_and_sex == by_band


band_ages = [5, 20, 40, 60, 80]


@SETTINGS
@given(st.lists(st.lists(st.integers(1, 500), min_size=5, max_size=5), min_size=2, max_size=2),
       st.lists(st.integers(0, 20), min_size=2, max_size=2))
def test_equal_band_rates_adjust_to_the_crude_rate(spark, populations, factors):
    census_rows, death_rows = [], []
    for (pid, _), counts, factor in zip(NAMES[:2], populations, factors):
        for age, label, count in zip(band_ages, defaults.AGE_BAND_LABELS, counts):
            census_rows.append((2010, pid, "Mujer", age, LABELS[0], count))
            # Every band dies at the same rate, ``factor`` deaths per inhabitant.
            death_rows.append((2010, pid, "I10", "Circulatorio", "femenino", label,
                               count * factor))
    out = rates.age_adjusted_death_rate(spark.createDataFrame(death_rows, schemas.DEATHS),
                                        spark.createDataFrame(census_rows, schemas.CENSUS),
                                        spark.createDataFrame(NAMES[:2], schemas.PROVINCES),
                                        years=(2010, 2022)).collect()
    assert len(out) == 2
    for r in out:
        assert abs(r.tasa_ajustada - r.tasa_bruta) <= 1e-6 * max(1.0, r.tasa_bruta)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.integers(1, 12), st.integers(0, 2**31 - 1))
def test_flattening_ignores_partitioning_and_row_order(spark, small_dir, partitions, seed):
    grid = spark.read.schema(schemas.CENSUS_GRID).parquet(
        os.path.join(small_dir, "census_grid.parquet"))
    scattered = grid.orderBy(F.rand(seed)).repartition(partitions)
    expected = Counter(tuple(r) for r in census.flatten_census(grid).collect())
    assert Counter(tuple(r) for r in census.flatten_census(scattered).collect()) == expected
