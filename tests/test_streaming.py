"""The streams against the batch plans over the same rows, across restarts."""

import os
from collections import Counter

from pyspark.sql import functions as F

from padron.plans.census import build_census, flatten_census
from padron.sources.tables import read_raw
from padron.streaming.census import (
    read_census_stream_result,
    start_census_stream,
)
from padron.streaming.deaths import (
    category_year_totals,
    read_death_stream_result,
    start_death_stream,
)


def _rows(df):
    return Counter(tuple(row) for row in df.collect())


def _waves(df, *keys):
    wave = F.pmod(F.xxhash64(*keys), F.lit(2))
    return [df.where(wave == 0), df.where(wave == 1)]


def test_census_stream_compacts_and_survives_restarts(spark, medium_dir, tmp_path):
    grid = read_raw(spark, medium_dir, "census_grid")
    source, result, checkpoint = (str(tmp_path / name)
                                  for name in ("source", "result", "checkpoint"))
    # Each run catches up and stops; the next one restarts from the checkpoint with another
    # compaction interval.
    for rows, every in zip(_waves(grid, F.col("path")), (3, 4)):
        rows.repartition(6, "path").write.mode("append").parquet(source)
        start_census_stream(spark, source, result, checkpoint, files_per_batch=1,
                            compact_every=every).awaitTermination()
    assert os.listdir(os.path.join(result, "totals"))
    expected = build_census(flatten_census(grid))
    assert _rows(read_census_stream_result(spark, result)) == _rows(expected)


def test_census_stream_with_no_batch_is_empty(spark, tmp_path):
    assert read_census_stream_result(spark, str(tmp_path / "nothing")).count() == 0


def test_death_stream_survives_restart(spark, small_dir, tmp_path):
    raw = read_raw(spark, small_dir, "death_records")
    categories = read_raw(spark, small_dir, "cause_categories")
    source, result, checkpoint = (str(tmp_path / name)
                                  for name in ("source", "result", "checkpoint"))
    for rows in _waves(raw, *raw.columns):
        rows.repartition(3).write.mode("append").parquet(source)
        start_death_stream(spark, source, categories, result, checkpoint,
                           files_per_batch=2).awaitTermination()
    expected = category_year_totals(raw, categories)
    assert _rows(read_death_stream_result(spark, result)) == _rows(expected)
