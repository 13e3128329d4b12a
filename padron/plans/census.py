"""Census coverage job: report sheets to the curated census table and the census reports.

Flattening costs one shuffle of the grid (by workbook path) and one sort; everything after
it works on aggregates whose size is bounded by jurisdictions x sexes x ages x labels x years,
not by the number of workbooks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import (
    band_values,
    membership_flag,
    parse_count,
    parse_int,
    recode_values,
)
from padron.operators.sheets import (
    annotate_sheet_rows,
    block_labels,
    block_rows,
    cell,
    section_markers,
    section_rows,
    spread_workbooks,
)
from padron.operators.tables import pivot_periods


def census_sections(grid: DataFrame, marker: str = defaults.SECTION_MARKER) -> DataFrame:
    """Index of the jurisdiction sections of every sheet:
    ``path, section_row, provincia, nombre, seq``."""
    return section_markers(grid, marker)


def census_section_rows(grid: DataFrame, **layout) -> DataFrame:
    """Every sheet row under a marker, tagged with its section:
    ``path, row_idx, section_row, provincia``."""
    return section_rows(annotate_sheet_rows(grid, **layout))


def census_block_rows(grid: DataFrame, **layout) -> DataFrame:
    """Rows of each section classified into label, data and terminator rows, with their
    block number and whether they carry counts: ``path, row_idx, provincia, block, kind,
    keep``."""
    return block_rows(annotate_sheet_rows(grid, **layout))


def census_block_labels(grid: DataFrame, **layout) -> DataFrame:
    """Coverage label of each block of each sheet, from the first section:
    ``path, block, anio, cobertura_medica``."""
    narrow = grid.withColumn("cells", F.slice("cells", 1, 3))
    return block_labels(annotate_sheet_rows(spread_workbooks(narrow), **layout))


def flatten_census(grid: DataFrame, sexes: Sequence[str] = defaults.SEX_COLUMNS,
                   zero_token: str = defaults.ZERO_TOKEN, **layout) -> DataFrame:
    """Tidy rows of every coverage sheet, one per data row and sex.

    Columns ``path, row_idx, sexo, anio, provincia, edad, cobertura_medica, cantidad``.
    Only the first sheet of a workbook is read. Counts of ``zero_token`` are 0; any count or
    age cell that is blank or not a whole number fails the job.
    """
    men, women = sexes
    rows = (annotate_sheet_rows(grid, **layout)
            .where(F.col("keep"))
            .select("path", "row_idx", "anio", "provincia",
                    parse_int(cell(2), "age").alias("edad"),
                    F.col("label").alias("cobertura_medica"),
                    cell(3).alias(men), cell(4).alias(women)))
    long = rows.unpivot(["path", "row_idx", "anio", "provincia", "edad", "cobertura_medica"],
                        [men, women], "sexo", "_cantidad")
    return long.select(
        "path", "row_idx", "sexo",
        F.col("anio").cast("int").alias("anio"),
        F.col("provincia").cast("int").alias("provincia"),
        "edad",
        "cobertura_medica",
        parse_count("_cantidad", zero_token).alias("cantidad"),
    )


def build_census(flat: DataFrame,
                 merge: Mapping[str, str] = defaults.COVERAGE_MERGE) -> DataFrame:
    """Curated census: older coverage labels merged, counts summed per year, jurisdiction,
    sex, age and coverage (``anio, provincia, sexo, edad, cobertura_medica, cantidad``).

    The sum is pre-aggregated in every task, so the shuffle carries at most one row per group
    and task whatever the skew of jurisdictions across workbooks.
    """
    keys = ["anio", "provincia", "sexo", "edad", "cobertura_medica"]
    return (flat.select("anio", "provincia", "sexo", "edad",
                        recode_values("cobertura_medica", merge).alias("cobertura_medica"),
                        "cantidad")
            .groupBy(*keys)
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad")))


def provinces_from_census(grid: DataFrame,
                          aliases: Mapping[str, str] = defaults.PROVINCE_ALIASES,
                          marker: str = defaults.SECTION_MARKER) -> DataFrame:
    """Distinct jurisdiction ids and names of the section markers (``id, nombre``)."""
    return (section_markers(grid, marker)
            .select(F.col("provincia").alias("id"),
                    recode_values("nombre", aliases).alias("nombre"))
            .distinct())


def _with_names(census: DataFrame, provinces: DataFrame) -> DataFrame:
    # Both sides are aggregates; adaptive execution broadcasts whichever proves small.
    names = provinces.select(F.col("id").alias("provincia"), "nombre")
    return census.join(names, "provincia", "inner")


def coverage_by_age_band(census: DataFrame, provinces: DataFrame,
                         years: Sequence[int] = defaults.CENSUS_YEARS,
                         covered: Sequence[str] = defaults.COVERED_LABELS,
                         edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                         bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Inhabitants with and without coverage per jurisdiction name and age band, for two
    census years, ordered by name and band."""
    return (_coverage_by_band(census, provinces, years, covered, edges, bands)
            .orderBy(F.asc_nulls_last("Provincia"), F.asc_nulls_last("Rango_etario")))


def coverage_change_by_age_band(census: DataFrame, provinces: DataFrame,
                                years: Sequence[int] = defaults.CENSUS_YEARS,
                                covered: Sequence[str] = defaults.COVERED_LABELS,
                                edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                                bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """Change in inhabitants without coverage from the first to the second census year per
    jurisdiction name and age band (``Provincia, Rango_etario,
    Habitantes_sin_cobertura_en_<first>, Habitantes_sin_cobertura_en_<second>, Cambio``),
    largest rise first, then by name and band."""
    before, after = (f"Habitantes_sin_cobertura_en_{year}" for year in years)
    return (_coverage_by_band(census, provinces, years, covered, edges, bands)
            .select("Provincia", "Rango_etario", before, after,
                    (F.col(after) - F.col(before)).alias("Cambio"))
            .orderBy(F.desc_nulls_last("Cambio"), F.asc_nulls_last("Provincia"),
                     F.asc_nulls_last("Rango_etario")))


def coverage_by_age_band_and_sex(census: DataFrame, provinces: DataFrame,
                                 years: Sequence[int] = defaults.CENSUS_YEARS,
                                 covered: Sequence[str] = defaults.COVERED_LABELS,
                                 edges: Sequence[int] = defaults.AGE_BAND_EDGES,
                                 bands: Sequence[str] = defaults.AGE_BAND_LABELS) -> DataFrame:
    """The coverage report by age band split by sex (``Provincia, Rango_etario, Sexo`` and
    the four counts of the two census years), ordered by name, band and sex."""
    return (_coverage_by_band(census, provinces, years, covered, edges, bands,
                              extra={"sexo": "Sexo"})
            .orderBy(F.asc_nulls_last("Provincia"), F.asc_nulls_last("Rango_etario"),
                     F.asc_nulls_last("Sexo")))


def coverage_by_sex(census: DataFrame, provinces: DataFrame,
                    covered: Sequence[str] = defaults.COVERED_LABELS) -> DataFrame:
    """Inhabitants with and without coverage per census year, jurisdiction name and sex
    (``anio, nombre, sexo, con_cobertura, sin_cobertura``), ordered by year, name and sex.

    The census is summed per year, jurisdiction, sex and coverage flag before it meets the
    names, so the join is between aggregates bounded by the curated grain.
    """
    flagged = (census.groupBy("anio", "provincia", "sexo",
                              membership_flag("cobertura_medica", covered).alias("_cubierto"))
               .agg(F.sum("cantidad").alias("_cantidad")))

    def total(is_covered: bool):
        cond = F.col("_cubierto") == F.lit(is_covered)
        return F.sum(F.when(cond, F.col("_cantidad")).otherwise(F.lit(0))).cast("bigint")

    return (_with_names(flagged, provinces)
            .groupBy("anio", "nombre", "sexo")
            .agg(total(True).alias("con_cobertura"), total(False).alias("sin_cobertura"))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre"),
                     F.asc_nulls_last("sexo")))


def _coverage_by_band(census: DataFrame, provinces: DataFrame, years: Sequence[int],
                      covered: Sequence[str], edges: Sequence[int],
                      bands: Sequence[str], extra: dict[str, str] | None = None) -> DataFrame:
    # ``extra`` maps further census columns to output names that split the bands.
    first, second = years
    extra = extra or {}
    rows = _with_names(census, provinces).select(
        F.col("nombre").alias("Provincia"),
        band_values("edad", edges, bands).alias("Rango_etario"),
        *[F.col(source).alias(name) for source, name in extra.items()],
        "anio", "cantidad",
        membership_flag("cobertura_medica", covered).alias("_cubierto"))

    def total(year: int, is_covered: bool):
        cond = (F.col("anio") == F.lit(year)) & (F.col("_cubierto") == F.lit(is_covered))
        return F.sum(F.when(cond, F.col("cantidad")).otherwise(F.lit(0))).cast("bigint")

    return (rows.groupBy("Provincia", "Rango_etario", *extra.values())
            .agg(total(first, True).alias(f"Habitantes_con_cobertura_en_{first}"),
                 total(first, False).alias(f"Habitantes_sin_cobertura_en_{first}"),
                 total(second, True).alias(f"Habitantes_con_cobertura_en_{second}"),
                 total(second, False).alias(f"Habitantes_sin_cobertura_en_{second}")))


def population_by_province(census: DataFrame, provinces: DataFrame) -> DataFrame:
    """Population per year and jurisdiction name (``anio, nombre, cantidad_habitantes``),
    ordered by population, name and year."""
    return (_with_names(census, provinces)
            .groupBy("anio", "nombre")
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad_habitantes"))
            .orderBy(F.asc_nulls_last("cantidad_habitantes"), F.asc_nulls_last("nombre"),
                     F.asc_nulls_last("anio")))


def population_comparison(population: DataFrame,
                          years: Sequence[int] = defaults.CENSUS_YEARS) -> DataFrame:
    """Population of each name in two years side by side (``nombre, habitantes_<year>``);
    a missing year is null. Names seen only in other years keep a row."""
    wide = pivot_periods(population, ["nombre"], "anio", "cantidad_habitantes", years,
                         prefix="habitantes_")
    return wide.orderBy(F.asc_nulls_last("nombre"))


def census_jurisdictions_unmatched(census: DataFrame, provinces: DataFrame) -> DataFrame:
    """Census population per year of jurisdictions that no jurisdiction id matches, which
    the name-based reports therefore drop (``anio, provincia, cantidad``)."""
    ids = provinces.select(F.col("id").alias("provincia"))
    return (census.groupBy("anio", "provincia")
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad"))
            .join(ids, "provincia", "left_anti")
            .select("anio", "provincia", "cantidad"))


def census_total_row_check(grid: DataFrame, zero_token: str = defaults.ZERO_TOKEN,
                           **layout) -> DataFrame:
    """Each coverage block checked against its own total row.

    ``path, provincia, block, varones_total, varones_suma, mujeres_total, mujeres_suma,
    coincide``. A blank total is null and never coincides. The grouping keys contain the
    workbook path and year, on which the rows are already partitioned, so this adds no shuffle.
    """
    def count(column: int):
        return F.when(~is_total | cell(column).isNotNull(), parse_count(cell(column), zero_token))

    rows = annotate_sheet_rows(grid, **layout)
    is_total = (F.col("kind") == F.lit("terminator")) & (F.col("block") < F.col("n_blocks"))
    rows = (rows.where(F.col("keep") | is_total)
            .select("path", "anio", "section_row", "provincia", "block",
                    is_total.alias("_total"), count(3).alias("_men"), count(4).alias("_women")))

    def part(value: str, of_total: bool):
        picked = F.when(F.col("_total") == F.lit(of_total), F.col(value))
        total = F.max(picked) if of_total else F.coalesce(F.sum(picked), F.lit(0))
        return total.cast("bigint")

    checked = (rows.groupBy("path", "anio", "section_row", "provincia", "block")
               .agg(part("_men", True).alias("varones_total"),
                    part("_men", False).alias("varones_suma"),
                    part("_women", True).alias("mujeres_total"),
                    part("_women", False).alias("mujeres_suma"),
                    F.max(F.col("_total").cast("int")).alias("_has_total"))
               .where(F.col("_has_total") == 1))
    return checked.select(
        "path", "provincia", "block", "varones_total", "varones_suma",
        "mujeres_total", "mujeres_suma",
        (F.col("varones_total").eqNullSafe(F.col("varones_suma"))
         & F.col("mujeres_total").eqNullSafe(F.col("mujeres_suma"))).alias("coincide"))


def census_label_inventory(grid: DataFrame,
                           merge: Mapping[str, str] = defaults.COVERAGE_MERGE,
                           **layout) -> DataFrame:
    """Distinct coverage labels per year and block, with the number of workbooks carrying
    each and the label after harmonisation (``anio, block, cobertura_medica, workbooks,
    armonizado``)."""
    return (census_block_labels(grid, **layout)
            .groupBy("anio", "block", "cobertura_medica")
            .agg(F.count_distinct("path").alias("workbooks"))
            .withColumn("armonizado", recode_values("cobertura_medica", merge)))
