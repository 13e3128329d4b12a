"""Mortality jobs: raw death records to curated facts and dimensions, and their reports.

The death records are the large fact table. Every plan here joins them only to lookups whose
size is proven small (broadcast, so no shuffle of the facts and no skew from a hot cause
code), and every report aggregates the facts before any further join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import recode_values, strip_quotes
from padron.operators.tables import (
    append_unknown_member,
    checked_broadcast,
    null_safe_semi_join,
    rank_by_peak,
    split_halves,
)


def undescribed_codes(raw: DataFrame) -> DataFrame:
    """Distinct cause codes with a null description on at least one row (``codigo``).

    A pruned scan of two columns with the null test pushed to the file reader, then a
    partially aggregated distinct.
    """
    return (raw.where(F.col("cie10_clasificacion").isNull())
            .select(F.col("cie10_causa_id").alias("codigo"))
            .distinct())


def category_lookup(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """The category table with each code's unknown-cause flag:
    ``codigo_def, categorias, sin_descripcion``.

    It has exactly as many rows as the category table, since each code matches at most one
    row of the distinct undescribed codes.
    """
    flagged = undescribed_codes(raw).select(F.col("codigo").alias("codigo_def"),
                                            F.lit(True).alias("sin_descripcion"))
    return (categories.select("codigo_def", "categorias")
            .join(flagged, "codigo_def", "left")
            .select("codigo_def", "categorias",
                    F.coalesce(F.col("sin_descripcion"), F.lit(False)).alias("sin_descripcion")))


def build_deaths(raw: DataFrame, categories: DataFrame,
                 unknown_code: str = defaults.UNKNOWN_CAUSE_CODE,
                 max_broadcast_rows: int = defaults.BROADCAST_MAX_ROWS,
                 recorded_as: str | None = None) -> DataFrame:
    """Curated death facts, one row per match of a death row with the category table.

    ``anio, provincia_id, codigo_defuncion, categoria_defuncion, sexo, grupo_edad,
    cantidad``. Codes are matched exactly; a code without category is dropped and a code
    listed k times gives k rows. Jurisdiction 98 becomes 99, and a code that lacks a
    description on any row (any year) becomes ``unknown_code``. ``recorded_as`` names an
    additional first column with the code as recorded.
    """
    lookup = checked_broadcast(category_lookup(raw, categories), bound=categories,
                               max_rows=max_broadcast_rows)
    joined = raw.join(lookup, raw["cie10_causa_id"] == lookup["codigo_def"], "inner")
    recorded = [F.col("cie10_causa_id").alias(recorded_as)] if recorded_as else []
    return joined.select(
        *recorded,
        "anio",
        recode_values("jurisdiccion_de_residencia_id",
                      {defaults.UNKNOWN_JURISDICTION_FROM: defaults.UNKNOWN_JURISDICTION})
        .cast("int").alias("provincia_id"),
        F.when(F.col("sin_descripcion"), F.lit(unknown_code))
        .otherwise(F.col("cie10_causa_id")).alias("codigo_defuncion"),
        F.col("categorias").alias("categoria_defuncion"),
        F.col("Sexo").alias("sexo"),
        "grupo_edad",
        "cantidad",
    )


def recorded_deaths(raw: DataFrame) -> DataFrame:
    """Every recorded death once (``anio, provincia_id, grupo_edad, cantidad``), whatever its
    cause code: the counts behind death rates. Jurisdiction 98 becomes 99."""
    return raw.select(
        "anio",
        recode_values("jurisdiccion_de_residencia_id",
                      {defaults.UNKNOWN_JURISDICTION_FROM: defaults.UNKNOWN_JURISDICTION})
        .cast("int").alias("provincia_id"),
        "grupo_edad", "cantidad")


def build_causes(raw: DataFrame, unknown_code: str = defaults.UNKNOWN_CAUSE_CODE,
                 unknown_label: str = defaults.UNKNOWN_CAUSE_LABEL) -> DataFrame:
    """Cause dimension (``codigo, clasificacion``): distinct described codes with their
    descriptions unquoted, plus the unknown-cause member, ordered by code.

    The job fails if a described code already equals ``unknown_code``.
    """
    described = (raw.where(F.col("cie10_clasificacion").isNotNull())
                 .select(F.col("cie10_causa_id").alias("codigo"),
                         strip_quotes("cie10_clasificacion").alias("clasificacion"))
                 .distinct())
    causes = append_unknown_member(described, "codigo",
                                   {"codigo": unknown_code, "clasificacion": unknown_label})
    return causes.orderBy(F.asc_nulls_last("codigo"), F.asc_nulls_last("clasificacion"))


def provinces_from_deaths(raw: DataFrame,
                          excluded: int = defaults.UNKNOWN_JURISDICTION_FROM) -> DataFrame:
    """Jurisdiction dimension of all reports (``id, nombre``): distinct residence ids other
    than ``excluded`` with their names unquoted, ordered by id."""
    return (raw.where(F.col("jurisdiccion_de_residencia_id") != F.lit(excluded))
            .select(F.col("jurisdiccion_de_residencia_id").cast("int").alias("id"),
                    strip_quotes("jurisdicion_residencia_nombre").alias("nombre"))
            .distinct()
            .orderBy(F.asc_nulls_last("id"), F.asc_nulls_last("nombre")))


def deaths_by_cause_periods(deaths: DataFrame, causes: DataFrame,
                            years: Sequence[int] = defaults.DEATH_YEARS) -> DataFrame:
    """Deaths in two years per cause description (``clasificacion_defuncion,
    def_<year>...``); codes sharing a description merge, a code with k descriptions counts
    k times. Descriptions without rows in those years are absent.

    The facts are summed per code first (the year filter reaches the scan, and partition
    pruning applies to a table written by year); only those sums meet the cause table.
    """
    per_code = (deaths.where(F.col("anio").isin(list(years)))
                .groupBy("codigo_defuncion")
                .agg(*[F.sum(F.when(F.col("anio") == F.lit(y), F.col("cantidad")))
                       .alias(f"_d{y}") for y in years]))
    names = causes.select(F.col("codigo").alias("codigo_defuncion"),
                          F.col("clasificacion").alias("clasificacion_defuncion"))
    return (per_code.join(names, "codigo_defuncion", "inner")
            .groupBy("clasificacion_defuncion")
            .agg(*[F.coalesce(F.sum(f"_d{y}"), F.lit(0)).cast("bigint").alias(f"def_{y}")
                   for y in years]))


def cause_change(periods: DataFrame, years: Sequence[int] = defaults.DEATH_YEARS) -> DataFrame:
    """Adds ``diferencia`` = later minus earlier year, largest rise first."""
    first, last = years
    return (periods.withColumn("diferencia",
                               (F.col(f"def_{last}") - F.col(f"def_{first}")).cast("bigint"))
            .orderBy(F.desc_nulls_last("diferencia"),
                     F.asc_nulls_last("clasificacion_defuncion")))


def deaths_by_category_year(deaths: DataFrame) -> DataFrame:
    """Deaths per category and year present (``anio, categoria_defuncion, cantidad``),
    largest first; a null category is a group of its own and gaps are not filled."""
    return (deaths.groupBy("anio", "categoria_defuncion")
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad"))
            .orderBy(F.desc_nulls_last("cantidad"), F.asc_nulls_last("anio"),
                     F.asc_nulls_last("categoria_defuncion")))


def deaths_by_province_year(deaths: DataFrame, provinces: DataFrame) -> DataFrame:
    """Deaths per year and jurisdiction name (``anio, nombre, cantidad``), ordered by year and
    name. The facts are summed per year and jurisdiction id before they meet the names;
    ids that share a name are merged."""
    names = provinces.select(F.col("id").alias("provincia_id"), "nombre")
    return (deaths.groupBy("anio", "provincia_id")
            .agg(F.sum("cantidad").alias("_cantidad"))
            .join(names, "provincia_id", "inner")
            .groupBy("anio", "nombre")
            .agg(F.sum("_cantidad").cast("bigint").alias("cantidad"))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre")))


def death_share_by_category(deaths: DataFrame, provinces: DataFrame) -> DataFrame:
    """Deaths per year, jurisdiction name and cause category with the category's share of
    the year's deaths in the jurisdiction (``anio, nombre, categoria_defuncion, cantidad,
    proporcion``), ordered by year, name and category.

    The facts are summed per year, jurisdiction id and category before they meet the names;
    the share's denominator is a window over that aggregate, one partition per year and
    name holding at most one row per category.
    """
    names = provinces.select(F.col("id").alias("provincia_id"), "nombre")
    counts = (deaths.groupBy("anio", "provincia_id", "categoria_defuncion")
              .agg(F.sum("cantidad").alias("_cantidad"))
              .join(names, "provincia_id", "inner")
              .groupBy("anio", "nombre", "categoria_defuncion")
              .agg(F.sum("_cantidad").cast("bigint").alias("cantidad")))
    total = F.sum("cantidad").over(Window.partitionBy("anio", "nombre"))
    share = F.when(total != F.lit(0), F.col("cantidad").cast("double") / total)
    return (counts.withColumn("proporcion", share)
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("nombre"),
                     F.asc_nulls_last("categoria_defuncion")))


def deaths_by_age_group_and_sex(deaths: DataFrame) -> DataFrame:
    """Deaths per year, age group and sex of the curated facts
    (``anio, grupo_edad, sexo, cantidad``), ordered by year, age group and sex; null values
    form groups of their own."""
    return (deaths.groupBy("anio", "grupo_edad", "sexo")
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad"))
            .orderBy(F.asc_nulls_last("anio"), F.asc_nulls_last("grupo_edad"),
                     F.asc_nulls_last("sexo")))


def leading_causes_of_death(deaths: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` leading cause categories per year, sex and age group.

    Columns ``anio, sexo, grupo_edad, categoria_defuncion, puesto, defunciones, proporcion``.
    Equal counts share a place, and all categories tied for the last place stay. Categories
    without deaths are left out. ``proporcion`` is the share of all the group's deaths,
    whatever ``k`` is. The windows see one row per group and category, not the facts.
    """
    group = ["anio", "sexo", "grupo_edad"]
    counts = (deaths.groupBy(*group, "categoria_defuncion")
              .agg(F.sum("cantidad").cast("bigint").alias("defunciones"))
              .where("defunciones > 0"))
    place = F.rank().over(Window.partitionBy(*group).orderBy(F.desc("defunciones")))
    total = F.sum("defunciones").over(Window.partitionBy(*group))
    return (counts.select(*group, "categoria_defuncion", place.alias("puesto"), "defunciones",
                          (F.col("defunciones").cast("double") / total).alias("proporcion"))
            .where(F.col("puesto") <= k)
            .orderBy(*[F.asc_nulls_last(c) for c in (*group, "puesto", "categoria_defuncion")]))


def category_peak_rank(series: DataFrame) -> DataFrame:
    """Categories ranked by their peak yearly count (``categoria_defuncion, peak, rank``)."""
    return rank_by_peak(series, "categoria_defuncion", "cantidad")


def category_tiers(series: DataFrame) -> DataFrame:
    """Ranked categories split into a higher (1) and a lower (2) half."""
    return split_halves(category_peak_rank(series))


def death_category_count(deaths: DataFrame) -> DataFrame:
    """Number of distinct categories (``n``), a null category counting as one."""
    return (deaths.select("categoria_defuncion").distinct()
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def death_series_by_tier(series: DataFrame) -> DataFrame:
    """Every yearly row with its category's rank and tier
    (``anio, categoria_defuncion, cantidad, rank, tier``).

    The tiers have one row per category; adaptive execution broadcasts them once their
    measured size is below its threshold."""
    tiers = category_tiers(series).select(
        F.col("categoria_defuncion").alias("_categoria"), "rank", "tier")
    joined = series.join(tiers,
                         series["categoria_defuncion"].eqNullSafe(tiers["_categoria"]),
                         "inner")
    return (joined.select("anio", "categoria_defuncion", "cantidad", "rank", "tier")
            .orderBy("rank", "anio"))


def tier_series(series: DataFrame, tier: int = 1) -> DataFrame:
    """The yearly rows of the categories of one tier, ordered by category and year."""
    members = category_tiers(series).where(F.col("tier") == F.lit(tier))
    return (null_safe_semi_join(series, members, "categoria_defuncion")
            .orderBy(F.asc_nulls_last("categoria_defuncion"), F.asc_nulls_last("anio")))
