"""Periodic runs of words in texts, such as a phrase that a page repeats over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that covers two
periods or more and at least ``min_length`` words, and that no neighbouring word continues.

1. Every run holds pieces of ``min_length / 2`` words that the text has twice, and such pieces cover it
   whole. Stretches covered by repeated pieces are cut out; all runs lie inside them.
2. Baier's grouping, the first phase of his suffix sorter, gives the longest Lyndon word from each word
   on: groups of equal context are handled from the highest down, and each hands its length to the nearest
   lower position on its left. It runs under the order of words and under the reverse order.
3. The root of every run is one of these Lyndon words. The longest common extensions of a root and of the
   place one period on give the run. They are found by hashes of stretches of 2, 4, 8 ... words.

A text is handled whole by one task. Memory grows with the repeated part of a text, not with the table. A
null or empty text has no runs; the words of texts without runs stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T

MIN_LENGTH = 12
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def lyndon_lengths(ranks: list[int], n_ranks: int) -> list[int]:
    """Length of the longest Lyndon word that starts at each position; rank 0 is a border and gets 1."""
    n = len(ranks)
    members: list[list[int]] = [[] for _ in range(n_ranks)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    group = ranks.copy()
    below = [*range(-1, n_ranks - 1)]
    length, left, done = [1] * n, [-1] * n, bytearray(n)
    above = [*range(1, n_ranks + 1)]
    at = n_ranks - 1
    while at > 0:
        grown: dict[tuple[int, int], list[int]] = {}  # by group and number of contexts taken over
        last, times, size = -1, 0, 0
        for i in members[at]:
            if group[i] != at:
                continue
            j = i - 1
            while j >= 0 and done[j]:
                j = left[j]
            left[i], done[i] = j, 1
            if j < 0:
                continue
            if j == last:
                times += 1
            else:
                if times:
                    grown.setdefault((group[last], times), []).append(last)
                last, times = j, 1
            size = length[i]
            length[j] = i + size - j
        if times:
            grown.setdefault((group[last], times), []).append(last)
        lower = -1
        for key in sorted(grown):
            if key[0] == 0:
                continue
            if key[0] != lower:
                lower = under = key[0]
            new, over = len(members), above[under]
            members.append(grown[key])
            for i in grown[key]:
                group[i] = new
            below.append(under)
            above.append(over)
            above[under] = below[over] = new
            under = new
        at = below[at]
    return length


class _Extensions:
    """Longest common extensions of two positions, by hashes of 1, 2, 4 ... neighbouring letters."""

    def __init__(self, letters: np.ndarray, longest: int):
        self.n = len(letters)
        self.levels = [letters]
        for k in range(max(longest, 1).bit_length() - 1):
            own = self.levels[-1]
            self.levels.append(T.mix(own[: len(own) - (1 << k)] * _LEFT + own[1 << k :] * _RIGHT) if len(own) > 1 << k else own[:0])

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal letters from ``a`` and from ``b`` on, where ``a < b``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            own = self.levels[k]
            inside = np.flatnonzero(b + found < len(own))
            same = own[a[inside] + found[inside]] == own[b[inside] + found[inside]]
            found[inside[same]] += 1 << k
        return found

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal letters before ``a`` and before ``b``."""
        found = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            own = self.levels[k]
            inside = np.flatnonzero(a - found >= 1 << k)
            same = own[a[inside] - found[inside] - (1 << k)] == own[b[inside] - found[inside] - (1 << k)]
            found[inside[same]] += 1 << k
        return found


def sequence_runs(letters: np.ndarray, borders: np.ndarray, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """First position, length and period of each run, in order. No run crosses a border, whose letters are
    all different."""
    inner = np.ones(len(letters), bool)
    inner[borders] = False
    kinds, ranks = np.unique(letters[inner], return_inverse=True)
    order = np.zeros(len(letters), np.int64)
    edges = np.r_[-1, borders, len(letters)]
    extensions = _Extensions(letters, int(np.diff(edges).max()))
    found = []
    for own in (ranks + 1, len(kinds) - ranks):
        order[inner] = own
        period = np.array(lyndon_lengths(order.tolist(), len(kinds) + 1), np.int64)
        root = np.flatnonzero(inner & (np.arange(len(letters)) + period < len(letters)))
        period = period[root]
        near = letters[root] == letters[root + period]
        near[root > 0] |= (letters[root - 1] == letters[root + period - 1])[root > 0]
        root, period = root[near], period[near]
        before, after = extensions.left(root, root + period), extensions.right(root, root + period)
        size = period + before + after
        kept = size >= np.maximum(min_length, 2 * period)
        found.append(np.stack([root - before, size, period])[:, kept])
    start, size, period = np.unique(np.concatenate(found, axis=1), axis=1)
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def slice_runs(found: T.Words, min_length: int = MIN_LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of all texts of a slice: number of the first word in the slice, length and period."""
    covered = np.r_[False, T.repeated_words(found, min_length // 2), False]
    edge = np.flatnonzero(covered[1:] != covered[:-1])
    begins, ends = edge[::2], edge[1::2]
    # Stretches of neighbouring texts are cut where a text ends.
    if len(begins):
        cuts = np.flatnonzero(found.rows[1:] != found.rows[:-1]) + 1
        cuts = cuts[covered[1:-1][cuts] & covered[1:-1][cuts - 1]]
        begins, ends = np.sort(np.r_[begins, cuts]), np.sort(np.r_[ends, cuts])
    long = ends - begins >= min_length
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return (np.empty(0, np.int64),) * 3
    size = ends - begins + 1  # with a border
    first = np.cumsum(size) - size
    word = np.arange(size.sum()) - np.repeat(first - begins, size)
    borders = first + size - 1
    letters = found.hashes[np.minimum(word, len(found.hashes) - 1)]
    letters[borders] = T.mix(np.arange(len(borders), dtype=np.uint64) ^ _LEFT)
    start, length, period = sequence_runs(letters, borders, min_length)
    return word[start], length, period


def _joined(part: T.Slice, found: T.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    # One more byte after each text makes room for a space after its last word.
    data = np.insert(part.data, part.starts[1:], 32)
    begins, ends = found.begins + found.rows, found.ends + found.rows
    begins, ends, rows = begins[kept], ends[kept], found.rows[kept]
    last = np.ones(len(rows), bool)
    last[:-1] = rows[1:] != rows[:-1]
    ends = ends + ~last
    inside = np.zeros(len(data) + 1, np.int8)
    np.add.at(inside, begins, 1)
    np.add.at(inside, ends, -1)
    data = data[np.cumsum(inside[:-1], dtype=np.int8).view(bool)]
    data[T.WHITE[data]] = 32
    offsets = np.zeros(part.rows + 1, np.int64)
    np.cumsum(np.bincount(rows, ends - begins, part.rows), out=offsets[1:])
    return pa.LargeStringArray.from_buffers(part.rows, pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every document.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period``, by start and
    period. ``collapsed`` is the text without the words that any run repeats after its first period, the rest
    joined by single spaces.
    """
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in T.slices(batch.column(1)):
                found = T.words(part)
                start, length, period = slice_runs(found, min_length)
                dropped = np.zeros(len(found.hashes) + 1, np.int64)
                np.add.at(dropped, start + period, 1)
                np.add.at(dropped, start + length, -1)
                firsts = np.searchsorted(found.rows, np.arange(part.rows + 1))
                cuts = np.searchsorted(start, firsts).astype(np.int32)
                row = found.rows[start]
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - firsts[row], length, period)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.ListArray.from_arrays(pa.array(cuts), runs),
                     _joined(part, found, np.cumsum(dropped[:-1]) == 0)], names=["doc_id", "runs", "collapsed"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and digests of the list of runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"),
                                                              (-r["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", (-F.col("best.before")).alias("start"), "best.length", (-F.col("best.shorter")).alias("period"),
        F.floor(F.col("best.length") * 1000 / -F.col("best.shorter")).cast("long").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
