"""Delivered files by suffix, each exactly once, whatever its name.

Spark's file sources skip most names that start with ``_`` or ``.``, and everything in folders named
so. These functions find what Spark skips and read it all the same.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from padron.session import work_dir

# The readers run on the executors; ship this module's code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?(?=/)")
_COPY_BYTES = 8 << 20


def suffix_glob(suffix: str) -> str:
    """File-name pattern of a suffix such as ``.csv`` in any letter case."""
    return "*" + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in suffix)


def listed_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``path, content`` of the files under ``folder`` that Spark itself lists, sub-folders included."""
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", suffix_glob(suffix))
            .option("recursiveFileLookup", "true")
            .load(folder).select("path", "content"))


def skipped_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths of the files under ``folder`` that Spark skips because of their names.

    Only files and folders named with a first ``_`` or ``.`` reach the driver; those that Spark has listed all
    the same are taken out.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    system = hadoop.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    level, names = re.sub(r"([\\{}\[\]*?])", r"\\\1", folder.rstrip("/")), set()
    parent, _, own = level.rpartition("/")
    pattern = f"{parent}/{own}" if own[:1] in ("_", ".") and system.isFile(hadoop.Path(folder)) else level + "/{_*,.*}"
    while len(system.globStatus(hadoop.Path(level)) or []):
        for found in system.globStatus(hadoop.Path(pattern)) or []:
            files = system.listFiles(found.getPath(), True)
            while files.hasNext():
                names.add(files.next().getPath().toString())
        level += "/*"
        pattern = level + "/{_*,.*}"
    odd = [name for name in names if name.lower().endswith(suffix)]
    if not odd:
        return []
    rows = spark.createDataFrame([(name,) for name in odd], "path string")
    return [row.path for row in rows.join(listed_files(spark, folder, suffix).select("path"), "path", "left_anti").collect()]


def open_file(path: str):
    """Stream of a file named as Spark lists it: ``#``, ``?`` and ``%`` stand for themselves."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        filesystem, name = pafs.LocalFileSystem(), SCHEME.sub("", path)
    else:
        filesystem, name = pafs.FileSystem.from_uri(quote(path, safe=":/@"))
    return filesystem.open_input_stream(name, compression=None)


def _contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path in batch["path"]:
            with open_file(path) as stream:
                yield pd.DataFrame({"path": [path], "content": [stream.read()]})


def all_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """``path, content`` of every file under ``folder`` with the suffix, in any letter case."""
    files, skipped = listed_files(spark, folder, suffix), skipped_files(spark, folder, suffix)
    if skipped:
        paths = spark.createDataFrame([(path,) for path in skipped], "path string")
        files = files.union(paths.repartition(len(skipped)).mapInPandas(_contents, "path string, content binary"))
    return files


def plainly_named_copies(spark: SparkSession, folder: str, suffix: str) -> str | None:
    """A new folder with copies of the files that Spark skips, named so that it reads them; None if
    there are none. Each file is copied in pieces by one task."""
    skipped = skipped_files(spark, folder, suffix)
    if not skipped:
        return None
    target = work_dir(spark, "copies")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs
        from pyspark import TaskContext

        filesystem, base = pafs.FileSystem.from_uri(target if "://" in target else f"file://{target}")
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            for number, path in zip(batch["number"], batch["path"]):
                own = f"{base}/_{number}-{TaskContext.get().taskAttemptId()}"
                with open_file(path) as source, filesystem.open_output_stream(own) as out:
                    while piece := source.read(_COPY_BYTES):
                        out.write(piece)
                filesystem.move(own, f"{base}/{number}{suffix}")
                yield pd.DataFrame({"number": [number]})

    rows = spark.createDataFrame(list(enumerate(skipped)), "number long, path string")
    rows.repartition(len(skipped)).mapInPandas(copy, "number long").collect()
    return target
