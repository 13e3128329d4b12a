"""Facility job: the health-facility registry to curated tables and intensive-care counts.

The registry is projected row by row (no shuffle). The report counts intensive-care rows per
department key and funding flag first, so the joins to the department and jurisdiction
dimensions see one row per department, never one per facility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron import defaults
from padron.functions.columns import composite_key, label_flag, membership_flag

KeyWidths = Sequence[int] | None


def department_key(widths: KeyWidths = defaults.DEPARTMENT_KEY_WIDTHS):
    """Text key of a department: jurisdiction id then department id, zero-padded to
    ``widths`` (``None`` for the plain digits)."""
    return composite_key(["provincia_id", "departamento_id"], widths)


def build_facilities(raw: DataFrame, widths: KeyWidths = defaults.DEPARTMENT_KEY_WIDTHS,
                     public_origins: Sequence[str] = defaults.PUBLIC_ORIGINS,
                     icu_types: Sequence[str] = defaults.ICU_TYPES) -> DataFrame:
    """Curated facilities, one row per registry row (``id, nombre, id_departamento,
    es_publico, terapia_intensiva``); the flags are exact list membership, never null."""
    return raw.select(
        F.col("establecimiento_id").cast("bigint").alias("id"),
        F.col("establecimiento_nombre").alias("nombre"),
        department_key(widths).alias("id_departamento"),
        membership_flag("origen_financiamiento", public_origins).alias("es_publico"),
        membership_flag("tipologia_nombre", icu_types).alias("terapia_intensiva"),
    )


def build_departments(raw: DataFrame,
                      widths: KeyWidths = defaults.DEPARTMENT_KEY_WIDTHS) -> DataFrame:
    """Department dimension (``id, provincia_id, nombre``): distinct departments of the
    registry with a non-null key, names exactly as written, ordered by jurisdiction and
    key text."""
    return (raw.select(department_key(widths).alias("id"),
                       F.col("provincia_id").cast("int").alias("provincia_id"),
                       F.col("departamento_nombre").alias("nombre"))
            .where(F.col("id").isNotNull())
            .distinct()
            .orderBy(F.asc_nulls_last("provincia_id"), F.asc_nulls_last("id"),
                     F.asc_nulls_last("nombre")))


def _icu_counts(facilities: DataFrame) -> DataFrame:
    return (facilities.where(F.col("terapia_intensiva"))
            .groupBy("id_departamento", "es_publico")
            .agg(F.count(F.lit(1)).alias("_filas")))


def icu_by_funding(facilities: DataFrame, departments: DataFrame, provinces: DataFrame,
                   labels: Sequence[str] = defaults.FUNDING_LABELS) -> DataFrame:
    """Intensive-care facilities per jurisdiction name and funding label
    (``provincia, financiamiento, cantidad``).

    Every joined combination counts once: a department key with two names, or a
    jurisdiction with two names, counts its facilities twice. Rows with a null or unmatched
    key drop out.
    """
    public, private = labels
    depts = departments.select(F.col("id").alias("id_departamento"),
                               F.col("provincia_id").alias("_provincia_id"))
    names = provinces.select(F.col("id").alias("_provincia_id"),
                             F.col("nombre").alias("provincia"))
    joined = (_icu_counts(facilities)
              .join(depts, "id_departamento", "inner")
              .join(names, "_provincia_id", "inner"))
    return (joined.groupBy("provincia",
                           label_flag("es_publico", public, private).alias("financiamiento"))
            .agg(F.sum("_filas").cast("bigint").alias("cantidad"))
            .orderBy(F.asc_nulls_last("provincia"), F.asc_nulls_last("financiamiento")))


def facilities_by_department(facilities: DataFrame, departments: DataFrame,
                             provinces: DataFrame) -> DataFrame:
    """Facilities per jurisdiction name and department (``provincia, id_departamento,
    departamento, establecimientos, terapia_intensiva, publicos``): all registry rows, those
    with intensive care and those publicly funded, ordered by name, key and department name.

    The registry is counted per department key before it meets the dimensions; as in the
    intensive-care report, a key with two names gives a row per name, and rows with a null
    or unmatched key drop out.
    """
    def flagged(flag: str):
        return F.sum(F.when(F.col(flag), F.lit(1)).otherwise(F.lit(0)))

    counts = (facilities.groupBy("id_departamento")
              .agg(F.count(F.lit(1)).alias("_filas"),
                   flagged("terapia_intensiva").alias("_terapia"),
                   flagged("es_publico").alias("_publicos")))
    depts = departments.select(F.col("id").alias("id_departamento"),
                               F.col("provincia_id").alias("_provincia_id"),
                               F.col("nombre").alias("departamento"))
    names = provinces.select(F.col("id").alias("_provincia_id"),
                             F.col("nombre").alias("provincia"))
    return (counts.join(depts, "id_departamento", "inner")
            .join(names, "_provincia_id", "inner")
            .groupBy("provincia", "id_departamento", "departamento")
            .agg(F.sum("_filas").cast("bigint").alias("establecimientos"),
                 F.sum("_terapia").cast("bigint").alias("terapia_intensiva"),
                 F.sum("_publicos").cast("bigint").alias("publicos"))
            .orderBy(F.asc_nulls_last("provincia"), F.asc_nulls_last("id_departamento"),
                     F.asc_nulls_last("departamento")))


def icu_selected_provinces(report: DataFrame,
                           names: Sequence[str] = defaults.SELECTED_PROVINCES) -> DataFrame:
    """Rows of the intensive-care report whose jurisdiction name is in ``names`` (exact)."""
    return (report.where(F.col("provincia").isin(list(names)))
            .orderBy(F.asc_nulls_last("provincia"), F.asc_nulls_last("financiamiento")))


def icu_facilities_unmatched(facilities: DataFrame, departments: DataFrame,
                             provinces: DataFrame) -> DataFrame:
    """Intensive-care rows the funding report loses, with the reason
    (``id, nombre, id_departamento, motivo``): ``sin_clave`` for a null key,
    ``sin_departamento`` for a key no department has, ``sin_jurisdiccion`` when every
    department of the key lies in a jurisdiction absent from ``provinces``."""
    known = provinces.select(F.col("id").alias("provincia_id"),
                             F.lit(True).alias("_known")).distinct()
    status = (departments.select(F.col("id").alias("id_departamento"), "provincia_id")
              .join(known, "provincia_id", "left")
              .groupBy("id_departamento")
              .agg(F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_reachable")))
    icu = facilities.where(F.col("terapia_intensiva"))
    motivo = (F.when(F.col("id_departamento").isNull(), F.lit("sin_clave"))
              .when(F.col("_reachable").isNull(), F.lit("sin_departamento"))
              .when(~F.col("_reachable"), F.lit("sin_jurisdiccion")))
    return (icu.join(status, "id_departamento", "left")
            .select("id", "nombre", "id_departamento", motivo.alias("motivo"))
            .where(F.col("motivo").isNotNull()))
