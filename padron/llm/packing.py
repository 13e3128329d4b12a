"""Packing of token sequences into windows of fixed capacity with little padding.

A document becomes its token ids and an end token. Every full window's worth of a long document is
a window of its own. The rests of ``group_size`` documents at a time, cut into pieces of a third of a
window at most, are dealt to windows by Karmarkar-Karp differencing: the two partial partitions with the
largest spread are merged, the large parts of one with the small parts of the other, until one partition
of near-equal windows is left. The number of windows is the smallest that could hold the group; whenever
a window exceeds the capacity, the number rises by one and the pieces are dealt anew.

Each task packs the documents it reads, without a shuffle and with one group in memory; its last
group leaves at most one window partly empty. A null or empty text is the end token alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import bpe

CAPACITY = 2048
GROUP_SIZE = 512
CUTS = 3


def difference(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Deal items to ``n_windows`` sets of near-equal total size; returns the items of each set."""
    # A partial partition lists its non-empty parts, largest first; the others are empty.
    spread = lambda parts: parts[0][0] - (parts[-1][0] if len(parts) == n_windows else 0)
    queue = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(queue)
    serial = len(sizes)
    while len(queue) > 1:
        a, b = heapq.heappop(queue)[2], heapq.heappop(queue)[2]
        both = max(0, len(a) + len(b) - n_windows)
        small_a, small_b = a[len(a) - both :], b[len(b) - both :]
        parts = a[: len(a) - both] + b[: len(b) - both]
        parts += [(x + y, i + j) for (x, i), (y, j) in zip(small_a, reversed(small_b))]
        parts.sort(key=lambda part: -part[0])
        heapq.heappush(queue, (-spread(parts), serial, parts))
        serial += 1
    return [items for _, items in queue[0][2]] if queue else []


def pack_group(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``capacity``, each a list of pieces (item, start, length)."""
    pieces = []
    for item, size in enumerate(sizes):
        n = -(-size // max(1, capacity // CUTS))
        borders = [size * k // n for k in range(n + 1)]
        pieces += [(item, start, end - start) for start, end in zip(borders, borders[1:])]
    lengths = [length for *_, length in pieces]
    n_windows = max(1, -(-sum(lengths) // capacity))
    while True:
        windows = difference(lengths, n_windows)
        if max((sum(lengths[i] for i in window) for window in windows), default=0) <= capacity:
            return [[pieces[i] for i in sorted(window)] for window in windows]
        n_windows += 1


_FIELDS = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]


def pack_documents(docs: DataFrame, model_json: str, end_id: int = 1, capacity: int = CAPACITY,
                   group_size: int = GROUP_SIZE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document.

    ``doc_id``; ``start``: ids of the document before the piece; ``length``; ``ids``: the ids as
    little-endian unsigned 32-bit numbers; ``doc_tokens``: ids of the document with the end token;
    ``sequence_id``: the window; ``offset``: ids of the window before the piece.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = bpe.codec(shared.value, bpe.LibraryCodec)
        next_id = TaskContext.get().partitionId() << 32
        end = np.array([end_id], np.uint32)
        rests: list[tuple] = []  # document, ids before the rest, ids of the rest, ids of the document
        rows: list[tuple] = []
        arrow_id = None

        def table() -> pa.RecordBatch:
            ids, *rest = zip(*rows)
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, arrow_id), *(pa.array(x, kind) for x, kind in zip(rest, kinds))],
                names=["doc_id", *_FIELDS])

        def pack() -> None:
            nonlocal next_id
            for window in pack_group([len(x[2]) for x in rests], capacity):
                offset = 0
                for i, start, length in window:
                    doc, before, ids, total = rests[i]
                    piece = ids[start : start + length].astype("<u4").tobytes()
                    rows.append((doc, before + start, length, piece, total, next_id, offset))
                    offset += length
                next_id += 1
            rests.clear()

        for batch in batches:
            arrow_id = batch.column(0).type
            for first, texts in bpe.texts_of(batch):
                for doc, text in zip(batch.column(0).slice(first, len(texts)).to_pylist(), texts):
                    ids = np.concatenate([own.encode_array(text), end])
                    full = len(ids) // capacity * capacity
                    for start in range(0, full, capacity):
                        piece = ids[start : start + capacity].astype("<u4").tobytes()
                        rows.append((doc, start, capacity, piece, len(ids), next_id, 0))
                        next_id += 1
                    if full < len(ids):
                        rests.append((doc, full, ids[full:], len(ids)))
                    if len(rests) == group_size:
                        pack()
                    if len(rows) >= 1000:
                        yield table()
        if rests:
            pack()
        if rows:
            yield table()

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))
