"""Yearly deaths per category kept current while death records arrive as a stream.

The stream of raw death rows meets the fixed category table in a stream-static broadcast join
and feeds a streaming aggregation keyed by (year, category). Its state, one row per group, is
kept by Structured Streaming in the checkpoint, so a stop and restart at any point resumes
from the last committed batch: no row is lost or counted twice.

After each batch the whole aggregate (complete output mode; it has one row per year and
category) replaces the result table. Replaying a batch after a failure writes the same
result again, so the table always ends equal to the batch aggregate over all rows seen.

The unknown-cause recoding of codes (A00) depends on all rows seen so far but changes only
the cause code, never the category, so it has no bearing on this result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from padron import defaults, schemas
from padron.operators.tables import checked_broadcast


def category_year_totals(records: DataFrame, categories: DataFrame,
                         max_broadcast_rows: int = defaults.BROADCAST_MAX_ROWS) -> DataFrame:
    """Streaming (or batch) sum of deaths per year and category
    (``anio, categoria_defuncion, cantidad``), matching codes exactly; a code listed k times
    counts k times, a code without category not at all."""
    lookup = checked_broadcast(categories.select("codigo_def", "categorias"),
                               max_rows=max_broadcast_rows)
    joined = records.join(lookup, records["cie10_causa_id"] == lookup["codigo_def"], "inner")
    return (joined.groupBy("anio", F.col("categorias").alias("categoria_defuncion"))
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad")))


def start_death_stream(spark: SparkSession, source_dir: str, categories: DataFrame,
                       result_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None,
                       until_caught_up: bool = True) -> StreamingQuery:
    """Starts the stream over the Parquet files of death records arriving in ``source_dir``.

    ``until_caught_up`` processes what is there and stops (trigger ``availableNow``);
    otherwise the query keeps running. ``files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schemas.DEATH_RECORDS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    totals = category_year_totals(reader.parquet(source_dir), categories)

    def replace_result(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(replace_result))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


RESULT_SCHEMA = "anio int, categoria_defuncion string, cantidad bigint"


def read_death_stream_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current result table of the death stream."""
    return spark.read.schema(RESULT_SCHEMA).parquet(result_dir)
