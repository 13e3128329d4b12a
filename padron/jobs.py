"""Whole jobs: raw inputs to published curated tables, ending in a report.

Every job writes its curated tables (Parquet, overwriting one folder per table) and runs its
report over what it wrote, so each report reads a table with its lineage cut and, for the
death facts written by year, only the year partitions it needs. A rerun after a stop
overwrites every folder again, which replaces any partial output of the stopped run.

Each job takes a session and the folder of raw inputs; ``out_dir`` defaults to a new folder
under the session's work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron import defaults, schemas
from padron.plans import audits, census, deaths, duplicates, facilities, mortality, population, revision
from padron.plans import census_sql, deaths_sql, facilities_sql
from padron.session import work_dir
from padron.sources.csv import read_csv, read_csv_files, write_csv
from padron.sources.tables import read_curated, read_raw
from padron.sources.workbook import read_workbook_grid, read_workbook_table

# Tables partitioned on write, by table name.
PARTITIONS = {"deaths": ["anio"]}


def publish(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Overwrites ``path`` with ``df`` as Parquet.

    A partitioned table is rebalanced on its partition columns first: adaptive execution
    splits a skewed year into several tasks and merges small ones, so each year gets a few
    well-sized files instead of one file per year and task.
    """
    writer_input = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_input.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_and_read(spark: SparkSession, df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Publishes a curated table under ``out_dir/name`` and reads it back with its schema."""
    path = f"{out_dir}/{name}"
    publish(df, path, PARTITIONS.get(name))
    return read_curated(spark, path, name)


def publish_all(spark: SparkSession, tables: Mapping[str, DataFrame],
                out_dir: str) -> dict[str, DataFrame]:
    """Publishes several tables under ``out_dir`` and reads each back, as in
    ``publish_and_read``.

    The writes are independent Spark jobs, so they are submitted together from driver
    threads and the scheduler runs their tasks side by side: the small dimensions fill the
    cores the large facts leave idle, and the whole takes about as long as the largest
    table. The threads inherit the caller's job tags, group and other local properties.
    A failed write raises once all writes have ended.
    """
    task = inheritable_thread_target(spark)(publish_and_read)
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        pending = {name: pool.submit(task, spark, df, out_dir, name)
                   for name, df in tables.items()}
        return {name: future.result() for name, future in pending.items()}


def curated_builders(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six curated tables from the raw inputs of a folder."""
    return builders_of(lambda name: read_raw(spark, data_dir, name))


def builders_of(raw: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """Builders of the six curated tables; ``raw`` gives an input by name. Each builder asks only
    for the inputs its table needs."""
    return {
        "census": lambda: census.build_census(census.flatten_census(raw("census_grid"))),
        "facilities": lambda: facilities.build_facilities(raw("health_facilities")),
        "departments": lambda: facilities.build_departments(raw("health_facilities")),
        "deaths": lambda: deaths.build_deaths(raw("death_records"), raw("cause_categories")),
        "causes": lambda: deaths.build_causes(raw("death_records")),
        "provinces": lambda: deaths.provinces_from_deaths(raw("death_records")),
    }


def curated_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six curated tables, built lazily from the raw inputs."""
    return {name: build() for name, build in curated_builders(spark, data_dir).items()}


def publish_curated_tables(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Writes the six curated tables and reports each table's row count read back
    (``tabla, filas``)."""
    out_dir = out_dir or work_dir(spark, "curated")
    counts = []
    for name, back in publish_all(spark, curated_tables(spark, data_dir), out_dir).items():
        counts.append(back.agg(F.count(F.lit(1)).alias("filas"))
                      .select(F.lit(name).alias("tabla"), "filas"))
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def reports_on_published(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine main reports by name, computed from the six curated tables by name."""
    provinces = tables["provinces"]
    icu = facilities.icu_by_funding(tables["facilities"], tables["departments"], provinces)
    periods = deaths.deaths_by_cause_periods(tables["deaths"], tables["causes"])
    population = census.population_by_province(tables["census"], provinces)
    series = deaths.deaths_by_category_year(tables["deaths"])
    return {
        "coverage_by_age_band": census.coverage_by_age_band(tables["census"], provinces),
        "icu_by_funding": icu,
        "icu_selected_provinces": facilities.icu_selected_provinces(icu),
        "deaths_by_cause_periods": periods,
        "cause_change": deaths.cause_change(periods),
        "population_by_province": population,
        "population_comparison": census.population_comparison(population),
        "deaths_by_category_year": series,
        "death_series_by_tier": deaths.death_series_by_tier(series),
    }


# Number of key columns of each report, which come first; the others are measures.
REPORT_KEYS = {
    "coverage_by_age_band": 2,
    "icu_by_funding": 2,
    "icu_selected_provinces": 2,
    "deaths_by_cause_periods": 1,
    "cause_change": 1,
    "population_by_province": 2,
    "population_comparison": 1,
    "deaths_by_category_year": 2,
    "death_series_by_tier": 2,
}


def _long_report(name: str, report: DataFrame) -> DataFrame:
    keys, measures = report.columns[:REPORT_KEYS[name]], report.columns[REPORT_KEYS[name]:]
    second = F.col(keys[1]) if len(keys) > 1 else F.lit(None)
    values = F.array(*[F.struct(F.lit(m).alias("medida"), F.col(m).cast("bigint").alias("valor"))
                       for m in measures])
    return (report.select(F.lit(name).alias("informe"), F.col(keys[0]).cast("string").alias("clave_1"),
                          second.cast("string").alias("clave_2"), F.explode(values).alias("_value"))
            .select("informe", "clave_1", "clave_2", "_value.medida", "_value.valor"))


def reports_from_published_tables(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Writes the six curated tables once and computes the nine main reports from them.

    The reports come back in one long table ``informe, clave_1, clave_2, medida, valor``: one
    row per report row and measure, keys as text. No report reads the raw inputs.
    """
    return _publish_and_report(spark, curated_tables(spark, data_dir), out_dir)


def _publish_and_report(spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str | None) -> DataFrame:
    reports = reports_on_published(publish_all(spark, tables, out_dir or work_dir(spark, "curated")))
    first, *others = [_long_report(name, report) for name, report in reports.items()]
    for more in others:
        first = first.unionByName(more)
    return first


def reports_from_files(spark: SparkSession, census_dir: str, registry_dir: str, deaths_dir: str,
                       categories_dir: str, out_dir: str | None = None) -> DataFrame:
    """From delivered files to the nine main reports, in the form of ``reports_from_published_tables``.

    The folders hold the census workbooks, the registry workbooks, the death records and the category
    list, the last two as CSV. Every file counts whole and once, whatever its name. The six curated tables
    are written to ``out_dir`` and the reports read them there.
    """
    readers = {
        "census_grid": lambda: read_workbook_grid(spark, census_dir),
        "health_facilities": lambda: read_workbook_table(spark, registry_dir, schemas.HEALTH_FACILITIES),
        "death_records": lambda: read_csv_files(spark, deaths_dir, schemas.DEATH_RECORDS),
        "cause_categories": lambda: read_csv_files(spark, categories_dir, schemas.CAUSE_CATEGORIES),
    }
    # Each delivery is decoded once; the tables are built from its stored rows.
    inputs = work_dir(spark, "delivered")
    for name, read in readers.items():
        read().write.parquet(f"{inputs}/{name}.parquet")
    return _publish_and_report(spark, curated_tables(spark, inputs), out_dir)


# Row order of the curated tables as CSV; deaths follow the cause code as recorded, which is not written.
_RECORDED_CODE = "_codigo_registrado"
CSV_ORDER = {
    "census": ["anio", "provincia", "edad", "cobertura_medica"],
    "facilities": [],
    "departments": ["provincia_id", "id"],
    "deaths": [_RECORDED_CODE],
    "causes": ["codigo"],
    "provinces": ["id"],
}


def _values_per_column(name: str, table: DataFrame) -> DataFrame:
    measures = [F.struct(F.lit(column).alias("columna"), F.count(F.lit(1)).alias("filas"),
                         F.count(column).alias("con_valor"), F.count_distinct(column).alias("distintos"))
                for column in table.columns]
    return table.agg(F.array(*measures).alias("_columns")).select(F.lit(name).alias("tabla"), F.inline("_columns"))


def curated_tables_as_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the six curated tables as CSV, each in its documented order, and checks them by reading
    them back: ``tabla, columna, filas, con_valor, distintos`` per column.

    The part files of a table are in order by name. Empty fields are null, so an empty text reads as null.
    """
    out_dir = out_dir or work_dir(spark, "curated-csv")
    tables = curated_tables(spark, data_dir)
    tables["deaths"] = deaths.build_deaths(read_raw(spark, data_dir, "death_records"),
                                           read_raw(spark, data_dir, "cause_categories"), recorded_as=_RECORDED_CODE)
    checks = []
    for name, order in CSV_ORDER.items():
        schema = schemas.CURATED_TABLES[name]
        # The other columns break ties, so that the rows of one frequent value spread over several tasks.
        keys = dict.fromkeys([*order, *schema.fieldNames()]) if order else []
        rows = tables[name].orderBy(*[F.asc_nulls_last(c) for c in keys]) if order else tables[name]
        write_csv(rows.select(*schema.fieldNames()), f"{out_dir}/{name}")
        checks.append(_values_per_column(name, read_csv(spark, f"{out_dir}/{name}", schema)))
    first, *others = checks
    for more in others:
        first = first.unionByName(more)
    return first


# Sort order of the curated dimensions, written in this order and returned in it after the
# read back (a Parquet read does not keep the order of the files).
DIMENSION_ORDER = {
    "departments": ["provincia_id", "id", "nombre"],
    "causes": ["codigo", "clasificacion"],
    "provinces": ["id", "nombre"],
}


def publish_one(spark: SparkSession, data_dir: str, name: str,
                out_dir: str | None = None) -> DataFrame:
    """Builds one curated table from the raw inputs, writes it under ``out_dir/name`` and
    returns it as read back with its declared schema (dimensions in their sort order).

    The death facts are written by year; the cause table fails to write if a described code
    already equals the unknown-cause code.
    """
    out_dir = out_dir or work_dir(spark, name)
    back = publish_and_read(spark, curated_builders(spark, data_dir)[name](), out_dir, name)
    order = DIMENSION_ORDER.get(name)
    return back.orderBy(*[F.asc_nulls_last(c) for c in order]) if order else back


def publish_census(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the curated census table; returns it as read back."""
    return publish_one(spark, data_dir, "census", out_dir)


def publish_facilities(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Writes the curated facility table; returns it as read back."""
    return publish_one(spark, data_dir, "facilities", out_dir)


def publish_departments(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Writes the department table ordered by jurisdiction and key; returns it as read
    back."""
    return publish_one(spark, data_dir, "departments", out_dir)


def publish_deaths(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the death facts partitioned by year; returns them as read back."""
    return publish_one(spark, data_dir, "deaths", out_dir)


def publish_causes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the cause table ordered by code; returns it as read back."""
    return publish_one(spark, data_dir, "causes", out_dir)


def publish_provinces(spark: SparkSession, data_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Writes the jurisdiction table ordered by id; returns it as read back."""
    return publish_one(spark, data_dir, "provinces", out_dir)


def _subquery_count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS tabla, CAST(count(*) AS BIGINT) AS filas FROM ({sql})"


# Row counts of the six curated tables, in the DuckDB dialect.
PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join([
    _subquery_count("census", census_sql.BUILD_CENSUS),
    _subquery_count("facilities", facilities_sql.BUILD_FACILITIES),
    _subquery_count("departments", facilities_sql.BUILD_DEPARTMENTS),
    _subquery_count("deaths", deaths_sql.BUILD_DEATHS),
    _subquery_count("causes", deaths_sql.BUILD_CAUSES),
    _subquery_count("provinces", deaths_sql.PROVINCES_FROM_DEATHS),
])


def _census_and_provinces(spark: SparkSession, data_dir: str, out_dir: str):
    grid = read_raw(spark, data_dir, "census_grid")
    raw_deaths = read_raw(spark, data_dir, "death_records")
    written = publish_all(spark, {
        "census": census.build_census(census.flatten_census(grid)),
        "provinces": deaths.provinces_from_deaths(raw_deaths),
    }, out_dir)
    return written["census"], written["provinces"]


def census_coverage_job(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Census workbooks to the curated census and jurisdiction tables, ending in the
    coverage report by jurisdiction and age band."""
    out_dir = out_dir or work_dir(spark, "census-coverage")
    table, provinces = _census_and_provinces(spark, data_dir, out_dir)
    return census.coverage_by_age_band(table, provinces)


def census_population_job(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Census workbooks to yearly population per jurisdiction: the long form is written as
    a side output, the two census years side by side are returned."""
    out_dir = out_dir or work_dir(spark, "census-population")
    table, provinces = _census_and_provinces(spark, data_dir, out_dir)
    path = f"{out_dir}/population_by_province"
    publish(census.population_by_province(table, provinces), path)
    population = spark.read.parquet(path)
    return census.population_comparison(population)


def facility_icu_job(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None,
                     names: Sequence[str] = defaults.SELECTED_PROVINCES) -> DataFrame:
    """Registry to curated facility and department tables, ending in intensive-care counts
    per jurisdiction and funding type; the cut to ``names`` is written as a side output."""
    out_dir = out_dir or work_dir(spark, "facility-icu")
    raw = read_raw(spark, data_dir, "health_facilities")
    raw_deaths = read_raw(spark, data_dir, "death_records")
    written = publish_all(spark, {
        "facilities": facilities.build_facilities(raw),
        "departments": facilities.build_departments(raw),
        "provinces": deaths.provinces_from_deaths(raw_deaths),
    }, out_dir)
    report = facilities.icu_by_funding(written["facilities"], written["departments"],
                                       written["provinces"])
    publish(facilities.icu_selected_provinces(report, names), f"{out_dir}/icu_selected_provinces")
    return report


def _curated_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "death_records")
    categories = read_raw(spark, data_dir, "cause_categories")
    return deaths.build_deaths(raw, categories)


def _deaths_published(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return publish_and_read(spark, _curated_deaths(spark, data_dir), out_dir, "deaths")


def death_cause_change_job(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Raw deaths and categories to curated tables, ending in the change per cause
    description between the two compared years."""
    out_dir = out_dir or work_dir(spark, "death-cause-change")
    raw = read_raw(spark, data_dir, "death_records")
    written = publish_all(spark, {
        "deaths": _curated_deaths(spark, data_dir),
        "causes": deaths.build_causes(raw),
        "provinces": deaths.provinces_from_deaths(raw),
    }, out_dir)
    return deaths.cause_change(deaths.deaths_by_cause_periods(written["deaths"],
                                                              written["causes"]))


def death_trend_job(spark: SparkSession, data_dir: str,
                    out_dir: str | None = None) -> DataFrame:
    """Raw deaths to the yearly category series with rank and tier; the rows of each tier
    are written to a folder of their own (``tier=1``, ``tier=2``)."""
    out_dir = out_dir or work_dir(spark, "death-trend")
    facts = _deaths_published(spark, data_dir, out_dir)
    series = deaths.deaths_by_category_year(facts)
    path = f"{out_dir}/death_series_by_tier"
    publish(deaths.death_series_by_tier(series), path, ["tier"])
    return (spark.read.parquet(path)
            .select("anio", "categoria_defuncion", "cantidad", "rank",
                    F.col("tier").cast("int").alias("tier")))


def uncategorized_death_codes_job(spark: SparkSession, data_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Writes the death rows whose code has no category to a quarantine table and returns
    their rows and deaths per code."""
    out_dir = out_dir or work_dir(spark, "quarantine")
    raw = read_raw(spark, data_dir, "death_records")
    categories = read_raw(spark, data_dir, "cause_categories")
    path = f"{out_dir}/uncategorized_deaths"
    publish(audits.uncategorized_death_rows(raw, categories), path)
    quarantine = spark.read.schema(schemas.DEATH_RECORDS).parquet(path)
    return (quarantine.groupBy(F.col("cie10_causa_id").alias("codigo"))
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("defunciones")))


def departments_csv_round_trip(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Writes the department table as CSV, ordered by jurisdiction and key, and reads it
    back with its declared schema."""
    out_dir = out_dir or work_dir(spark, "departments-csv")
    path = f"{out_dir}/departamentos"
    raw = read_raw(spark, data_dir, "health_facilities")
    write_csv(facilities.build_departments(raw), path)
    return (read_csv(spark, path, schemas.DEPARTMENTS)
            .orderBy(F.asc_nulls_last("provincia_id"), F.asc_nulls_last("id"),
                     F.asc_nulls_last("nombre")))


# Yearly population -----------------------------------------------------------------------------

def _population(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Writes the yearly population per jurisdiction and age band; returns it as read back."""
    path = f"{out_dir or work_dir(spark, 'population')}/population_by_band"
    publish(population.population_by_band(read_raw(spark, data_dir, "population_estimates")), path)
    return spark.read.parquet(path)


def yearly_death_rates(spark: SparkSession, data_dir: str, standard_year: int = defaults.STANDARD_YEAR,
                       out_dir: str | None = None) -> DataFrame:
    """Crude and age-adjusted death rates per jurisdiction for every year; writes the population table."""
    died = population.deaths_by_band(read_raw(spark, data_dir, "death_records"))
    return population.yearly_death_rates(_population(spark, data_dir, out_dir), died, standard_year)


def excess_deaths(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deaths of 2020 to 2022 per jurisdiction against those expected; writes the population table."""
    died = population.deaths_by_band(read_raw(spark, data_dir, "death_records"))
    return population.excess_deaths(_population(spark, data_dir, out_dir), died)


def jurisdiction_health_profile(spark: SparkSession, data_dir: str, year: int = max(defaults.CENSUS_YEARS)) -> DataFrame:
    """Coverage, intensive care and age-adjusted mortality of each jurisdiction in one year."""
    table = census.build_census(census.flatten_census(read_raw(spark, data_dir, "census_grid")))
    return population.jurisdiction_health_profile(yearly_death_rates(spark, data_dir), table,
                                                  read_raw(spark, data_dir, "health_facilities"), year)


def uncovered_inhabitants_between_censuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inhabitants without health coverage per year, jurisdiction and age band, from the 2010 to the 2022 census."""
    table = census.build_census(census.flatten_census(read_raw(spark, data_dir, "census_grid")))
    people = population.population_by_band(read_raw(spark, data_dir, "population_estimates"))
    return population.uncovered_between_censuses(people, table)


def life_expectancy_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life expectancy per year and jurisdiction, and the years that each cause category takes from it."""
    people = population.population_by_band(read_raw(spark, data_dir, "population_estimates"))
    return mortality.life_expectancy_by_cause(people, read_raw(spark, data_dir, "death_records"),
                                              read_raw(spark, data_dir, "cause_categories"))


# Corrections of the published tables -----------------------------------------------------------

def uncategorized_deaths_recovered(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Proposes a category for every cause code that the category list lacks; writes the proposals and
    the death facts with them filled in. Deaths without a proposal are kept with a null category."""
    out_dir = out_dir or work_dir(spark, "recovered-deaths")
    raw, categories = read_raw(spark, data_dir, "death_records"), read_raw(spark, data_dir, "cause_categories")
    path = f"{out_dir}/proposed_categories"
    publish(mortality.propose_categories(raw, categories), path)
    proposed = spark.read.parquet(path)
    completed = categories.select("codigo_def", "categorias").union(proposed.select("codigo", "categoria_propuesta"))
    publish(deaths.build_deaths(raw, completed), f"{out_dir}/deaths", PARTITIONS["deaths"])
    return proposed


def facility_register_consolidated(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The facility register with double registrations merged; writes which establishment each id belongs to."""
    out_dir = out_dir or work_dir(spark, "establishments")
    registry, path = read_raw(spark, data_dir, "health_facilities"), f"{out_dir}/establishments"
    publish(duplicates.establishments(registry), path)
    return duplicates.consolidated_register(registry, spark.read.parquet(path))


def death_year_revision(spark: SparkSession, provisional: DataFrame, correction: DataFrame, categories: DataFrame,
                        years: Sequence[int], out_dir: str | None = None) -> DataFrame:
    """Writes the death facts of a provisional delivery, replaces ``years`` by a corrected one and returns
    the table as it then stands."""
    out_dir = out_dir or work_dir(spark, "death-revision")
    revision.write_revisable_deaths(provisional, categories, out_dir)
    revision.revise_deaths(correction, categories, out_dir, years)
    return revision.read_revisable_deaths(spark, out_dir)


# Ingest jobs over delivered files ------------------------------------------------------------

def census_from_workbooks(spark: SparkSession, workbook_dir: str, out_dir: str) -> DataFrame:
    """Decodes the first sheet of every census workbook under ``workbook_dir`` (``.xlsx`` in
    any letter case) and publishes the curated census table; returns it as read back."""
    grid = read_workbook_grid(spark, workbook_dir)
    return publish_and_read(spark, census.build_census(census.flatten_census(grid)),
                            out_dir, "census")


def deaths_from_csv(spark: SparkSession, deaths_csv: str, categories_csv: str,
                    out_dir: str) -> DataFrame:
    """Reads the death records and the category list as CSV with declared schemas and
    publishes the curated death facts; returns them as read back."""
    raw = read_csv_files(spark, deaths_csv, schemas.DEATH_RECORDS)
    categories = read_csv_files(spark, categories_csv, schemas.CAUSE_CATEGORIES)
    return publish_and_read(spark, deaths.build_deaths(raw, categories), out_dir, "deaths")


def facilities_from_workbooks(spark: SparkSession, workbook_dir: str,
                              out_dir: str) -> DataFrame:
    """Reads registry workbooks whose first row names the columns and publishes the curated
    facility table; returns it as read back."""
    raw = read_workbook_table(spark, workbook_dir, schemas.HEALTH_FACILITIES)
    return publish_and_read(spark, facilities.build_facilities(raw), out_dir, "facilities")


def decoded_first_sheets(spark: SparkSession, workbook_dir: str) -> DataFrame:
    """The first sheet of every workbook under ``workbook_dir`` as grid rows
    (``path, sheet, row_idx, cells``)."""
    return read_workbook_grid(spark, workbook_dir).select("path", "sheet", "row_idx", "cells")


# Ad hoc SQL ----------------------------------------------------------------------------------

def run_sql(spark: SparkSession, text: str, tables: Mapping[str, DataFrame],
            args: Mapping[str, object] | None = None) -> DataFrame:
    """Runs SQL text over DataFrames registered as temporary views under the given names.

    ``args`` fills named parameters (``:name``); a list or tuple becomes an array, to be
    used as ``array_contains(:names, column)``.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    bound = {}
    for key, value in (args or {}).items():
        if isinstance(value, (list, tuple)):
            bound[key] = F.array(*[F.lit(v) for v in value])
        else:
            bound[key] = value
    return spark.sql(text, args=bound)


# Intensive-care units per jurisdiction and funding type, for a list of jurisdiction names,
# over the curated tables.
ICU_FOR_NAMES_SQL = """
SELECT p.nombre AS provincia,
       CASE WHEN f.es_publico THEN 'estatal' ELSE 'privado' END AS financiamiento,
       CAST(count(*) AS BIGINT) AS cantidad
FROM facilities f
JOIN departments d ON d.id = f.id_departamento
JOIN provinces p ON p.id = d.provincia_id
WHERE f.terapia_intensiva AND array_contains(:names, p.nombre)
GROUP BY p.nombre, f.es_publico
ORDER BY provincia, financiamiento
"""


def sql_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw inputs under their own names and the curated tables under theirs."""
    tables = {name: read_raw(spark, data_dir, name) for name in schemas.RAW_TABLES}
    tables.update(curated_tables(spark, data_dir))
    return tables


def parameterized_sql_report(spark: SparkSession, data_dir: str,
                             text: str = ICU_FOR_NAMES_SQL,
                             args: Mapping[str, object] | None = None) -> DataFrame:
    """A caller's SQL over the raw and curated tables registered by name; by default the
    intensive-care report for the selected jurisdictions."""
    if args is None:
        args = {"names": list(defaults.SELECTED_PROVINCES)}
    return run_sql(spark, text, sql_tables(spark, data_dir), args)
