"""Data-quality audits of the raw inputs: what the curated tables keep, drop or double.

Each audit is a partially aggregated group-by (skewed keys are reduced inside every task
before the shuffle) or an anti join against a small lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import is_quoted, membership_flag
from padron.operators.tables import checked_broadcast


def undescribed_cause_codes(raw: DataFrame) -> DataFrame:
    """Codes with a null description on at least one row, folded into the unknown cause
    (``codigo, filas_sin_descripcion, filas``)."""
    return (raw.groupBy(F.col("cie10_causa_id").alias("codigo"))
            .agg(F.sum(F.col("cie10_clasificacion").isNull().cast("bigint"))
                 .alias("filas_sin_descripcion"),
                 F.count(F.lit(1)).alias("filas"))
            .where(F.col("filas_sin_descripcion") > 0))


def quoted_values(raw: DataFrame) -> DataFrame:
    """Jurisdiction names and cause descriptions wrapped in double quotes, with their
    cleaned forms and row counts (``columna, valor, limpio, filas``)."""
    name, desc = "jurisdicion_residencia_nombre", "cie10_clasificacion"
    values = F.array(F.struct(F.lit("nombre").alias("columna"), F.col(name).alias("valor")),
                     F.struct(F.lit("clasificacion").alias("columna"),
                              F.col(desc).alias("valor")))
    quoted = (raw.where(is_quoted(name) | is_quoted(desc))
              .select(F.inline(values))
              .where(is_quoted("valor")))
    return (quoted.groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("filas"))
            .select("columna", "valor",
                    F.col("valor").substr(F.lit(2), F.length("valor") - F.lit(2)).alias("limpio"),
                    "filas"))


def department_key_collisions(raw: DataFrame) -> DataFrame:
    """Unpadded department keys shared by several (jurisdiction, department) pairs
    (``clave, pares, facilidades``)."""
    pairs = (raw.where(F.col("provincia_id").isNotNull() & F.col("departamento_id").isNotNull())
             .groupBy("provincia_id", "departamento_id")
             .agg(F.count(F.lit(1)).alias("_filas")))
    key = F.concat(F.col("provincia_id").cast("string"), F.col("departamento_id").cast("string"))
    return (pairs.groupBy(key.alias("clave"))
            .agg(F.count(F.lit(1)).alias("pares"), F.sum("_filas").cast("bigint").alias("facilidades"))
            .where(F.col("pares") > 1))


def department_names_with_several_ids(raw: DataFrame) -> DataFrame:
    """Department names used with two or more department ids in one jurisdiction
    (``provincia_id, nombre, ids``)."""
    named = raw.where(F.col("provincia_id").isNotNull() & F.col("departamento_id").isNotNull()
                      & F.col("departamento_nombre").isNotNull())
    return (named.select("provincia_id", F.col("departamento_nombre").alias("nombre"),
                         "departamento_id").distinct()
            .groupBy("provincia_id", "nombre").agg(F.count(F.lit(1)).alias("ids"))
            .where(F.col("ids") >= 2))


def uncategorized_death_rows(raw: DataFrame, categories: DataFrame,
                             max_broadcast_rows: int = defaults.BROADCAST_MAX_ROWS
                             ) -> DataFrame:
    """Death rows whose code equals no category code (exact text): the quarantine."""
    codes = checked_broadcast(categories.select("codigo_def").distinct(), bound=categories,
                              max_rows=max_broadcast_rows)
    return raw.join(codes, raw["cie10_causa_id"] == codes["codigo_def"], "left_anti")


def uncategorized_death_codes(raw: DataFrame, categories: DataFrame) -> DataFrame:
    """Per unmatched cause code, its rows and deaths (``codigo, filas, defunciones``)."""
    return (uncategorized_death_rows(raw, categories)
            .groupBy(F.col("cie10_causa_id").alias("codigo"))
            .agg(F.count(F.lit(1)).alias("filas"),
                 F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("defunciones")))


def repeated_facility_ids(raw: DataFrame) -> DataFrame:
    """Facility ids on two or more registry rows (``establecimiento_id, filas,
    versiones``); ``versiones`` counts distinct complete rows, null equal to null."""
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_filas"))
    return (versions.groupBy("establecimiento_id")
            .agg(F.sum("_filas").cast("bigint").alias("filas"),
                 F.count(F.lit(1)).alias("versiones"))
            .where(F.col("filas") >= 2))


def cause_code_conflicts(categories: DataFrame) -> DataFrame:
    """Codes listed more than once in the category table (``codigo_def, filas,
    categorias``), a null category counting as one value."""
    per_value = categories.groupBy("codigo_def", "categorias").agg(F.count(F.lit(1)).alias("_n"))
    return (per_value.groupBy("codigo_def")
            .agg(F.sum("_n").cast("bigint").alias("filas"),
                 F.count(F.lit(1)).alias("categorias"))
            .where(F.col("filas") >= 2))


def funding_origin_inventory(raw: DataFrame,
                             public_origins: Sequence[str] = defaults.PUBLIC_ORIGINS,
                             icu_types: Sequence[str] = defaults.ICU_TYPES) -> DataFrame:
    """Every funding origin and facility type with its row count and the flag the curated
    table gives it (``campo, valor, filas, marcado``); null is a value of its own."""
    pairs = (raw.groupBy("origen_financiamiento", "tipologia_nombre")
             .agg(F.count(F.lit(1)).alias("_n")))

    def inventory(field: str, column: str, listed: Sequence[str]) -> DataFrame:
        return (pairs.groupBy(F.col(column).alias("valor"))
                .agg(F.sum("_n").cast("bigint").alias("filas"))
                .select(F.lit(field).alias("campo"), "valor", "filas",
                        membership_flag("valor", listed).alias("marcado")))

    return inventory("origen", "origen_financiamiento", public_origins).unionByName(
        inventory("tipologia", "tipologia_nombre", icu_types))


def jurisdiction_names_compare(census_provinces: DataFrame,
                               death_provinces: DataFrame) -> DataFrame:
    """Every (id, name) pair of either jurisdiction list with where it occurs
    (``id, nombre, en_censo, en_defunciones``); a null name is a value of its own."""
    left = census_provinces.select("id", "nombre", F.lit(True).alias("en_censo"),
                                   F.lit(False).alias("en_defunciones"))
    right = death_provinces.select("id", "nombre", F.lit(False).alias("en_censo"),
                                   F.lit(True).alias("en_defunciones"))
    return (left.unionByName(right)
            .groupBy("id", "nombre")
            .agg(F.max("en_censo").alias("en_censo"),
                 F.max("en_defunciones").alias("en_defunciones")))
