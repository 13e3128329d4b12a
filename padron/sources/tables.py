"""Readers of the raw input tables and of published curated tables, by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from padron import schemas


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw input table (``census_grid``, ``death_records``, ``health_facilities`` or
    ``cause_categories``) stored as ``<data_dir>/<name>.parquet``, with its declared schema.

    Column pruning and pushed filters reach the Parquet scan, so a report reading two
    columns of the death records reads only those two.
    """
    schema = schemas.RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_curated(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """A curated table written by the publishing job, read back with its declared schema
    and column order (partition columns included)."""
    schema = schemas.CURATED_TABLES[name]
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())
