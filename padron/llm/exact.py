"""Exact deduplication through a cuckoo-filter index of live digests.

The index keeps, for each distinct text, the digest of the row that stays. Its filter holds short
fingerprints in two candidate buckets each; a fingerprint hit counts only if the full digest stored
in that bucket's slot is equal. When a row with a larger id arrives, the live digest is deleted and
the new row's inserted. If an insertion finds no room, the filter doubles and is refilled from the
stored digests.

Each task first indexes the rows it reads, so that a group of copies leaves it as one row; the
digests are then dealt to partitions, and each partition indexes its share. Only digests and ids
are moved, never texts. A null text counts as empty; rows with a null id lose to any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with the id that stays and the number of rows of each."""

    def __init__(self, n_buckets: int = 1024):
        self.mask = n_buckets - 1  # the number of buckets is a power of two
        self.marks = [0] * (n_buckets * SLOTS)
        self.stored: list[tuple[bytes, int | None, int] | None] = [None] * (n_buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: bytes) -> int:
        """Slot of a live digest, or -1. A fingerprint hit is verified against the stored digest."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.marks[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return -1

    def delete(self, slot: int) -> None:
        self.marks[slot], self.stored[slot] = 0, None

    def insert(self, entry: tuple[bytes, int | None, int]) -> None:
        mark, bucket, second = self._places(entry[0])
        if 0 not in self.marks[bucket * SLOTS : bucket * SLOTS + SLOTS]:
            bucket = second
        for move in range(MAX_MOVES):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not self.marks[slot]:
                    self.marks[slot], self.stored[slot] = mark, entry
                    return
            slot = bucket * SLOTS + move % SLOTS
            self.marks[slot], mark = mark, self.marks[slot]
            self.stored[slot], entry = entry, self.stored[slot]
            bucket = self._other(bucket, mark)
        self._grow(entry)

    def _grow(self, left_over: tuple[bytes, int | None, int]) -> None:
        entries = [*self.entries(), left_over]
        self.__init__(2 * (self.mask + 1))
        for entry in entries:
            self.insert(entry)

    def add(self, digest: bytes, row_id: int | None, rows: int = 1) -> None:
        """Count rows of a text; the largest id stays live."""
        slot = self.find(digest)
        if slot < 0:
            self.insert((digest, row_id, rows))
            return
        _, live, size = self.stored[slot]
        if row_id is not None and (live is None or row_id > live):
            self.delete(slot)
            self.insert((digest, row_id, size + rows))
        else:
            self.stored[slot] = digest, live, size + rows

    def entries(self) -> Iterator[tuple[bytes, int | None, int]]:
        return (x for x in self.stored if x)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, id_type = CuckooIndex(), None
    for batch in batches:
        id_type = batch.column(1).type
        for digest, row_id, rows in zip(*(batch.column(k).to_pylist() for k in range(3))):
            index.add(digest, row_id, rows)
    entries = list(index.entries())
    for k in range(0, len(entries), 10_000):
        digests, ids, rows = zip(*entries[k : k + 10_000])
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, id_type),
                                          pa.array(rows, pa.int64())], names=["digest", "keep_id", "group_size"])


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents of equal text share ``keep_id``, their largest id.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest"))
    schema = f"digest binary, keep_id {rows.schema['doc_id'].dataType.simpleString()}, group_size long"
    live = (rows.select("digest", "doc_id", F.lit(1).cast("long").alias("n")).mapInArrow(_index, schema)
            .repartition("digest").mapInArrow(_index, schema))
    return (rows.join(live, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
