"""Comma-separated UTF-8 files as a Spark source and sink, with declared schemas.

The options keep text exactly: inner quotes are doubled, fields holding commas, quotes or
line breaks are quoted, and leading and trailing spaces are kept. An empty field reads as
null. Quoted fields may hold line breaks, so each file is read by one task; parallelism comes
from the number of files, which is how registry extracts are delivered. Written files hold at most
``ROWS_PER_FILE`` rows, so that reading one back stays a small task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from padron.sources.files import plainly_named_copies, suffix_glob

ROWS_PER_FILE = 500_000

_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}
# Packing by gzip at its usual level takes as long as all the rest of writing.
_FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


def _reader(spark: SparkSession, schema: StructType, multiline: bool) -> DataFrameReader:
    return (spark.read.options(**_TEXT_OPTIONS)
            .option("multiLine", str(multiline).lower())
            .option("enforceSchema", "false")
            .option("mode", "FAILFAST")
            .schema(schema))


def read_csv(spark: SparkSession, path: str, schema: StructType,
             multiline: bool = True) -> DataFrame:
    """Reads CSV files with a header, checking the header names against ``schema`` (no type
    inference). ``multiline=False`` lets Spark split large files when no field holds a line
    break."""
    return _reader(spark, schema, multiline).csv(path)


def read_csv_files(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Reads every ``.csv`` file under ``folder`` (any letter case, sub-folders included) exactly once,
    whatever its name, as ``read_csv`` does; also those packed by gzip (``.csv.gz``)."""
    rows = (_reader(spark, schema, True).option("pathGlobFilter", suffix_glob(".csv") + "{,.gz}")
            .option("recursiveFileLookup", "true").csv(folder))
    for suffix in (".csv", ".csv.gz"):
        if copies := plainly_named_copies(spark, folder, suffix):
            rows = rows.union(_reader(spark, schema, True).csv(copies))
    return rows


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              rows_per_file: int = ROWS_PER_FILE, compression: str = "none") -> None:
    """Overwrites ``path`` with the rows of ``df`` as CSV files with a header.

    Row order within the files follows the order of ``df``: a sorted DataFrame is written as
    range-partitioned files whose concatenation in name order is sorted.
    """
    writer = df.write.mode("overwrite").options(**_TEXT_OPTIONS, **_FAST_GZIP).option("quoteAll", "false")
    writer = writer.option("maxRecordsPerFile", rows_per_file).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
