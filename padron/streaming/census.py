"""The curated census kept current while workbooks arrive, one or more per micro-batch.

Flattening a sheet needs every row of its workbook, and all rows of a workbook arrive in the
same micro-batch, so each batch is flattened on its own (``foreachBatch``: the window
functions of the flattening run on the batch as a static DataFrame) and summed to the
curated grain. The result folder holds two tables, both partitioned by ``batch_id``:

* ``partials``: the sums of each batch alone;
* ``totals``: every ``compact_every`` batches, the sums of all batches so far, made from the
  previous total and the partials written since.

Both are written with dynamic partition overwrite, so a batch replayed after a stop rewrites
exactly its own partitions with the same rows: no workbook is lost or counted twice.

The current table is the latest total plus the partials newer than it. A read therefore
touches one total and fewer than ``compact_every`` partials, however many batches have run;
each of them is bounded by the curated grain (years x jurisdictions x sexes x ages x
labels), not by the number of workbooks.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from padron import schemas
from padron.plans.census import build_census, flatten_census

KEYS = ["anio", "provincia", "sexo", "edad", "cobertura_medica"]

COMPACT_EVERY = 8

_BATCH_DIR = re.compile(r"/batch_id=(\d+)/")

_STORED = StructType(schemas.CENSUS.fields + [StructField("batch_id", LongType(), True)])


def start_census_stream(spark: SparkSession, source_dir: str, result_dir: str,
                        checkpoint_dir: str, files_per_batch: int | None = None,
                        until_caught_up: bool = True,
                        compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Starts the stream over Parquet files of census grid rows arriving in ``source_dir``,
    each file holding whole workbooks. Batch ``n`` writes a total when ``n + 1`` is a
    multiple of ``compact_every``; it starts from the latest total of an earlier batch, so
    a restart with another ``compact_every`` stays exact."""
    if compact_every < 1:
        raise ValueError("compact_every must be at least 1")
    reader = spark.readStream.schema(schemas.CENSUS_GRID)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    grid = reader.parquet(source_dir)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        partial = build_census(flatten_census(batch))
        _write_partition(partial, f"{result_dir}/partials", batch_id)
        if (batch_id + 1) % compact_every == 0:
            session = batch.sparkSession
            base = _latest_total(session, result_dir, before=batch_id)
            total = _sum_from(session, result_dir, base, batch_id)
            _write_partition(total, f"{result_dir}/totals", batch_id)

    writer = (grid.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(add_batch))
    writer = writer.trigger(availableNow=True) if until_caught_up else writer
    return writer.start()


def read_census_stream_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current curated census: the latest total plus the partials written after it,
    summed per key."""
    return _sum_from(spark, result_dir, _latest_total(spark, result_dir))


def _write_partition(table: DataFrame, folder: str, batch_id: int) -> None:
    (table.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id")
     .parquet(folder))


def _partitioned(spark: SparkSession, folder: str) -> DataFrame | None:
    try:
        return spark.read.schema(_STORED).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest_total(spark: SparkSession, result_dir: str,
                  before: int | None = None) -> int | None:
    """Batch id of the latest total (of a batch before ``before`` when given), from the file
    listing alone: no file is opened."""
    totals = _partitioned(spark, f"{result_dir}/totals")
    if totals is None:
        return None
    ids = [int(m.group(1)) for m in map(_BATCH_DIR.search, totals.inputFiles()) if m]
    return max((i for i in ids if before is None or i < before), default=None)


def _sum_from(spark: SparkSession, result_dir: str, total_id: int | None,
              last_id: int | None = None) -> DataFrame:
    """The total of batch ``total_id`` (none when it is None) plus the partials
    after it, up to ``last_id`` when given, summed per key. The batch filters prune the
    partition folders before any file is read."""
    partials = _partitioned(spark, f"{result_dir}/partials")
    parts = []
    if partials is not None:
        newer = F.lit(True) if total_id is None else F.col("batch_id") > F.lit(total_id)
        if last_id is not None:
            newer = newer & (F.col("batch_id") <= F.lit(last_id))
        parts.append(partials.where(newer))
    if total_id is not None:
        totals = _partitioned(spark, f"{result_dir}/totals")
        if totals is not None:
            parts.append(totals.where(F.col("batch_id") == F.lit(total_id)))
    if not parts:
        return spark.createDataFrame([], schemas.CENSUS)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return (rows.groupBy(*KEYS)
            .agg(F.sum("cantidad").cast("bigint").alias("cantidad")))
