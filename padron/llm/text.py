"""Vectorised reading of Arrow text columns: byte classes, words, lines and their hashes.

Spark hands text to Python in Arrow batches. The functions here work on the bytes of a slice of
such a batch with numpy, so no Python object is made per word. Words are runs of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; a null text counts as empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import work_dir

SLICE_BYTES = 2 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOCK = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_WINDOW_FACTORS = _random.integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers(_BASE)
_INVERSES = _powers(pow(_BASE, -1, 2**64))


class Slice(NamedTuple):
    """Rows ``first`` to ``last`` of a batch: their bytes end to end, and where each row begins."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> int:
        return self.last - self.first


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of about ``max_bytes``; a longer text is a slice by itself."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        last = min(last, n)
        yield Slice(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each range; ranges are in order and don't overlap."""
    out = np.empty(len(begins), np.uint64)
    i = 0
    while i < len(begins):
        j = max(i + 1, int(np.searchsorted(ends, begins[i] + _BLOCK, "right")))
        b, e = begins[i], ends[j - 1]
        if e - b > _BLOCK:  # one very long range
            digest = hashlib.blake2b(data[b:e].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        else:
            sums = np.zeros(e - b + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[b:e]] * _POWERS[: e - b], out=sums[1:])
            out[i:j] = (sums[ends[i:j] - b] - sums[begins[i:j] - b]) * _INVERSES[begins[i:j] - b]
        i = j
    return mix(out + (ends - begins).astype(np.uint64))


class Words(NamedTuple):
    """Words of a slice in text order: hash, row within the slice, first byte, byte after."""

    hashes: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def words(part: Slice, lower: bool = False) -> Words:
    """All words of a slice; ``lower`` maps A-Z to a-z before hashing."""
    data = LOWER[part.data] if lower else part.data
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[part.starts] = True
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = ~solid
    begins = np.flatnonzero(solid & (gap[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid & (gap[2:] | edge[1:])) + 1
    rows = np.searchsorted(part.starts, begins, "right") - 1
    return Words(range_hashes(data, begins, ends), rows, begins, ends)


class Lines(NamedTuple):
    """Lines of a slice (texts split at line feeds) in text order; a row has one line at least."""

    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def lines(part: Slice) -> Lines:
    feeds = np.flatnonzero(part.data == 10)
    rows = np.concatenate([np.arange(part.rows), np.searchsorted(part.starts, feeds, "right") - 1])
    begins = np.concatenate([part.starts[:-1], feeds + 1])
    order = np.lexsort((begins, rows))
    rows, begins = rows[order], begins[order]
    ends = part.starts[rows + 1].copy()
    inner = rows[1:] == rows[:-1]
    ends[:-1][inner] = begins[1:][inner] - 1
    return Lines(rows, begins, ends)


def windows(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within a row, and the index of its first word."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total += hashes[k : n + k] * _WINDOW_FACTORS[k]
    firsts = np.flatnonzero(rows[:n] == rows[width - 1 :])
    return mix(total[firsts]), firsts


def seen_before_or_after(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    ordered = np.sort(keys)
    double = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(double):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(double, keys), len(double) - 1)
    return double[at] == keys


def find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted key among the sorted keys, -1 for none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def repeated_words(found: Words, width: int = 3) -> np.ndarray:
    """True for each word inside a run of ``width`` words that its text has twice or more."""
    marks = np.zeros(len(found.hashes), bool)
    keys, firsts = windows(found.hashes, found.rows, width)
    if len(keys):
        own = mix(keys + found.rows[firsts].astype(np.uint64) * np.uint64(_BASE))
        again = firsts[seen_before_or_after(own)]
        for k in range(width):
            marks[again + k] = True
    return marks


def sums_between(flags: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of true flags in each byte range."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[begins]


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as a table of the checkpoint folder and read back.

    Shuffle files of the write are removed at its end, not at some later garbage collection, so they don't
    pile up on the disks while the next tables are made.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)
    return spark.read.schema(frame.schema).parquet(path)


def map_texts(docs: DataFrame, per_slice: Callable[[Slice], dict[str, np.ndarray]], schema: str,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per document: ``doc_id`` and the arrays that ``per_slice`` returns.

    ``schema`` lists the columns after doc_id. No shuffle; a task holds one Arrow batch.
    """
    names = [x.split()[0] for x in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                made = per_slice(part)
                ids = batch.column(0).slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(made[x]) for x in names)],
                                                 names=["doc_id", *names])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, {schema}"))


def filter_texts(docs: DataFrame, keep: Callable[[Slice], np.ndarray], text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, for whose text ``keep`` is true. No shuffle."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                kept = np.concatenate([keep(part) for part in slices(batch.column(at))])
                yield batch.filter(pa.array(kept))

    return docs.mapInArrow(run, docs.schema)


def bounded_sample(labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id") -> DataFrame:
    """Ids and labels of at most ``max_rows`` labelled rows, chosen by a hash of the id.

    Rows with a null id or label are left out. The result is small by construction, so joining it
    as a broadcast is safe at any size of the corpus.
    """
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))


def id_remainder(id_col: str, divisor: int):
    """crc32 of the id written as text, modulo ``divisor``: a fixed split of rows into folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % divisor
