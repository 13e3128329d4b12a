"""The publishing jobs: each curated table is written, read back unchanged against its
reference SQL, partitioned and ordered as declared, and a rerun replaces the output."""

import os

import pytest
from pyspark.sql import Row

from padron import jobs, run, schemas
from padron.plans import census_sql, deaths_sql, facilities_sql

from compare import assert_same_rows, spark_rows

TABLES = {
    "census": (jobs.publish_census, census_sql.BUILD_CENSUS),
    "facilities": (jobs.publish_facilities, facilities_sql.BUILD_FACILITIES),
    "departments": (jobs.publish_departments, facilities_sql.BUILD_DEPARTMENTS),
    "deaths": (jobs.publish_deaths, deaths_sql.BUILD_DEATHS),
    "causes": (jobs.publish_causes, deaths_sql.BUILD_CAUSES),
    "provinces": (jobs.publish_provinces, deaths_sql.PROVINCES_FROM_DEATHS),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_published_table_matches_reference_sql(spark, data_root, tmp_path, folder, name):
    job, sql = TABLES[name]
    data_dir = os.path.join(data_root, folder)
    back = job(spark, data_dir, str(tmp_path))
    assert os.path.isdir(tmp_path / name)
    assert back.schema == schemas.CURATED_TABLES[name]
    assert_same_rows(back, sql, data_dir)


def test_deaths_are_written_by_year(spark, small_dir, tmp_path):
    back = jobs.publish_deaths(spark, small_dir, str(tmp_path))
    folders = {p for p in os.listdir(tmp_path / "deaths") if p.startswith("anio=")}
    years = {r.anio for r in back.select("anio").distinct().collect()}
    assert folders == {f"anio={y}" for y in years}


@pytest.mark.parametrize("job,order", [
    (jobs.publish_departments, ("provincia_id", "id")),
    (jobs.publish_causes, ("codigo",)),
    (jobs.publish_provinces, ("id",)),
])
def test_dimensions_come_back_in_their_order(spark, small_dir, tmp_path, job, order):
    rows = job(spark, small_dir, str(tmp_path)).collect()
    keys = [tuple(getattr(r, c) for c in order) for r in rows]
    assert keys == sorted(keys)


def test_rerun_replaces_the_output(spark, small_dir, tmp_path):
    first = spark_rows(jobs.publish_facilities(spark, small_dir, str(tmp_path)))
    second = spark_rows(jobs.publish_facilities(spark, small_dir, str(tmp_path)))
    assert sorted(first, key=repr) == sorted(second, key=repr)


def test_cause_table_fails_on_existing_unknown_code(spark, tmp_path):
    raw = spark.createDataFrame([
        Row(anio=2010, jurisdiccion_de_residencia_id=2, jurisdicion_residencia_nombre="X",
            cie10_causa_id="A00", cie10_clasificacion="Cólera", Sexo="1",
            grupo_edad="01", cantidad=3),
    ], schemas.DEATH_RECORDS)
    folder = tmp_path / "raw"
    raw.write.parquet(str(folder / "death_records.parquet"))
    with pytest.raises(Exception, match="unknown member"):
        jobs.publish_causes(spark, str(folder), str(tmp_path / "out")).collect()


def test_concurrent_publish_raises_a_failed_write_and_finishes_the_others(spark, tmp_path):
    from padron.plans import deaths

    # A described A00 code is made up for the test: it collides with the unknown-cause code.
    raw = spark.createDataFrame([
        Row(anio=2010, jurisdiccion_de_residencia_id=2, jurisdicion_residencia_nombre="X",
            cie10_causa_id="A00", cie10_clasificacion="Cólera", Sexo="1",
            grupo_edad="01", cantidad=3),
    ], schemas.DEATH_RECORDS)
    out = tmp_path / "out"
    with pytest.raises(Exception, match="unknown member"):
        jobs.publish_all(spark, {"causes": deaths.build_causes(raw),
                                 "provinces": deaths.provinces_from_deaths(raw)}, str(out))
    assert spark.read.parquet(str(out / "provinces")).collect() == [Row(id=2, nombre="X")]


def test_published_row_counts(spark, small_dir, tmp_path):
    report = jobs.publish_curated_tables(spark, small_dir, str(tmp_path))
    assert_same_rows(report, jobs.PUBLISHED_ROW_COUNTS_SQL, small_dir)
    assert sorted(os.listdir(tmp_path)) == sorted(schemas.CURATED_TABLES)


def test_trend_job_writes_each_tier_apart(spark, small_dir, tmp_path):
    report = jobs.death_trend_job(spark, small_dir, str(tmp_path))
    assert_same_rows(report, deaths_sql.DEATH_SERIES_BY_TIER, small_dir)
    tiers = {p for p in os.listdir(tmp_path / "death_series_by_tier") if p.startswith("tier=")}
    assert tiers <= {"tier=1", "tier=2"} and tiers


def test_sql_report_takes_list_parameters(spark, small_dir):
    text = ("SELECT nombre FROM provinces WHERE array_contains(:names, nombre) "
            "ORDER BY nombre")
    names = [r.nombre for r in jobs.publish_provinces(spark, small_dir).collect()][:2]
    rows = jobs.parameterized_sql_report(spark, small_dir, text, {"names": names}).collect()
    assert [r.nombre for r in rows] == sorted(names)


def test_reports_on_published_tables_equal_those_on_raw_inputs(spark, small_dir, tmp_path):
    report = jobs.reports_from_published_tables(spark, small_dir, str(tmp_path))
    files = report.inputFiles()
    assert files and all(str(tmp_path) in f for f in files)
    rows = report.collect()
    assert {r.informe for r in rows} == set(jobs.REPORT_KEYS)
    found = {(r.clave_1, r.clave_2): r.valor for r in rows if r.informe == "population_by_province"}
    assert found == {(str(r.anio), r.nombre): r.cantidad_habitantes
                     for r in run.population_by_province(spark, small_dir).collect()}
    found = {(r.clave_1, r.medida): r.valor for r in rows if r.informe == "cause_change"}
    assert found == {(r.clasificacion_defuncion, m): r[m] for r in run.cause_change(spark, small_dir).collect()
                     for m in ("def_2010", "def_2022", "diferencia")}
