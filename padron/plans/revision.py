"""Death facts that take corrected deliveries of single years.

The table keeps each fact's cause code as recorded, and beside the facts, per year, the codes that lack
a description on some record of that year. A correction replaces both for its years only. Whether a code
counts as the unknown cause depends on the records of all years, so that is settled when the table is
read: a code described at last gets its own code back in every year, without writing those years again.

Every year is a folder of its own and is written whole, so applying a correction again, or after a stop,
gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from padron import defaults, schemas
from padron.plans.deaths import build_deaths

_RECORDED = "codigo_registrado"
_FACTS = StructType([StructField(_RECORDED, StringType()),
                     *[f for f in schemas.DEATHS.fields if f.name != "codigo_defuncion"]])
_UNDESCRIBED = StructType([StructField("codigo", StringType()), schemas.DEATHS["anio"]])


def _parts(raw: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    facts = build_deaths(raw, categories, recorded_as=_RECORDED).select(*_FACTS.fieldNames())
    codes = raw.where(F.col("cie10_clasificacion").isNull()).select(F.col("cie10_causa_id").alias("codigo"), "anio")
    return {"facts": facts, "undescribed": codes.distinct()}


def write_revisable_deaths(raw: DataFrame, categories: DataFrame, folder: str) -> None:
    """Writes the death facts of all years under ``folder``."""
    for name, rows in _parts(raw, categories).items():
        rows.hint("rebalance", "anio").write.mode("overwrite").partitionBy("anio").parquet(f"{folder}/{name}")


def revise_deaths(correction: DataFrame, categories: DataFrame, folder: str, years: Sequence[int]) -> None:
    """Replaces the facts of ``years`` by the records of ``correction``, which holds those years whole; a
    year without records there ends up empty. Records of other years are not looked at."""
    for year in years:
        records = correction.where(F.col("anio") == F.lit(year))
        for name, rows in _parts(records, categories).items():
            rows.drop("anio").write.mode("overwrite").parquet(f"{folder}/{name}/anio={year}")


def read_revisable_deaths(spark: SparkSession, folder: str,
                          unknown_code: str = defaults.UNKNOWN_CAUSE_CODE) -> DataFrame:
    """The curated death facts as they stand, with the columns of ``build_deaths``.

    A code without description on any record of any year reads as ``unknown_code``. There are at most as
    many such codes as cause codes; Spark broadcasts them if their measured size allows.
    """
    facts = spark.read.schema(_FACTS).parquet(f"{folder}/facts")
    unknown = (spark.read.schema(_UNDESCRIBED).parquet(f"{folder}/undescribed")
               .select(F.col("codigo").alias(_RECORDED)).distinct().withColumn("_unknown", F.lit(True)))
    code = F.when(F.col("_unknown"), F.lit(unknown_code)).otherwise(F.col(_RECORDED)).alias("codigo_defuncion")
    return (facts.join(unknown, _RECORDED, "left")
            .select(*[code if name == "codigo_defuncion" else name for name in schemas.DEATHS.fieldNames()]))
