"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped edges.

A document is the set of its distinct runs of five words, A-Z lower-cased; a shorter text is one
run. Two documents are linked if their sets' intersection is at least 75 % of the union, and a
component is what links connect.

1. One hash per run fills the bins of a signature with minima; empty bins borrow from filled ones
   by fixed random probes (optimal densification). Equal sets are folded into their smallest id.
2. Bands of the signature are bucket keys. In each bucket a star of edges joins one member, the
   centre, with the others, so a bucket of n members costs n - 1 candidates.
3. Candidates are confirmed on the full sets. Members that a star leaves apart from its centre are
   compared with all members of that star, again on the full sets. So any two documents of one
   bucket are compared or already connected. The work is cut into cells of bounded size, and a cell
   returns a forest of links, not all pairs.

Joins that move texts sort both sides at every size, so that memory and disk grow with the input.

Texts without words are linked with nothing. With ``BANDS`` bands of ``ROWS`` bins a pair at the
limit shares no bucket with a probability of about 5 in a million. Rows with a null id are ignored.
Intermediate tables go to the session's checkpoint folder.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T
from padron.session import work_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
CELL_CHARS = 1_000_000
CELL_DOCS = 400

_random = np.random.Generator(np.random.PCG64(7))
_PROBES = _random.integers(0, BINS, (4096, BINS))
_FACTORS = _random.integers(1, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(part: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and where each text begins."""
    found = T.words(part, lower=True)
    keys, firsts = T.windows(found.hashes, found.rows, SHINGLE_WORDS)
    rows = found.rows[firsts]
    starts = np.searchsorted(found.rows, np.arange(part.rows + 1))
    size = np.diff(starts)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    whole = np.array([T.mix(np.sum(found.hashes[starts[r] : starts[r + 1]] * _FACTORS[size[r], : size[r]],
                                   keepdims=True))[0] for r in short], np.uint64)
    keys, rows = np.concatenate([keys, whole]), np.concatenate([rows, short])
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], np.searchsorted(rows[new], np.arange(part.rows + 1))


def band_keys(keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket keys of each text, one per band; texts without shingles get zeros."""
    n = len(starts) - 1
    rows = np.repeat(np.arange(n), np.diff(starts))
    bins = (keys >> np.uint64(64 - 7)).astype(np.int64)
    assert BINS == 128
    values, full = np.zeros((n, BINS), np.uint64), np.zeros((n, BINS), bool)
    first = np.ones(len(keys), bool)  # keys are sorted, so the first of a bin is its minimum
    first[1:] = (bins[1:] != bins[:-1]) | (rows[1:] != rows[:-1])
    values[rows[first], bins[first]] = keys[first]
    full[rows[first], bins[first]] = True
    todo = np.flatnonzero(full.any(1) & ~full.all(1))
    own, filled = full[todo], full[todo].copy()
    source = values[todo]
    made = source.copy()
    for probe in _PROBES:
        if not len(todo):
            break
        take = ~filled & own[:, probe]
        made[take] = source[:, probe][take]
        filled |= take
        done = filled.all(1)
        if done.any():
            values[todo[done]] = made[done]
            todo, own, filled, source, made = (x[~done] for x in (todo, own, filled, source, made))
    values[todo] = made
    bands = (values.reshape(n, BANDS, ROWS) * _FACTORS).sum(2, dtype=np.uint64)
    return T.mix(bands + np.arange(BANDS, dtype=np.uint64))


def _signatures(docs: DataFrame) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in T.slices(batch.column(1)):
                keys, starts = shingle_sets(part)
                size = np.diff(starts)
                digests = [hashlib.blake2b(keys[a:b].tobytes(), digest_size=16).digest() if b > a else None
                           for a, b in zip(starts, starts[1:])]
                bands = pa.array(band_keys(keys, starts).astype(np.int64).ravel())
                offsets = pa.array(np.arange(part.rows + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(size.astype(np.int64)),
                     pa.array(digests, pa.binary()), pa.ListArray.from_arrays(offsets, bands)],
                    names=["doc_id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_key binary, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``pairs`` whose documents ``a`` and ``b`` have similar enough full shingle sets."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    columns = pairs.columns
    rows = pairs.hint("merge").join(side("b"), "b").hint("merge").join(side("a"), "a").select(*columns, "text_a", "text_b")

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        if 100 * min(len(x), len(y)) < MIN_PERCENT * max(len(x), len(y)):
            return False
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= MIN_PERCENT * (len(x) + len(y) - both)

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                some = batch.slice(first, 200)
                sets = []
                for column in (len(columns), len(columns) + 1):
                    own = []
                    for part in T.slices(some.column(column)):
                        keys, starts = shingle_sets(part)
                        own += [keys[a:b] for a, b in zip(starts, starts[1:])]
                    sets.append(own)
                kept = pa.array([similar(x, y) for x, y in zip(*sets)], pa.bool_())
                yield some.select(columns).filter(kept)

    return rows.mapInArrow(run, pairs.schema)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts the lineage."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``id, label`` for every id of the links ``a, b``: the smallest id connected with it.

    Each pass hangs neighbours on the smallest id around them, first the larger ones, then the
    smaller. It ends when every id hangs on one other that hangs on nothing.
    """
    edges = links.toDF("a", "b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).where("u != v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = _stored(small, "edges")
        ends = edges.select("u", F.lit(1).alias("hangs")).union(edges.select("v", F.lit(0)))
        loose = ends.groupBy("u").agg(F.sum("hangs").alias("up"), F.min("hangs").alias("low"))
        if loose.where("up > 1 or up = 1 and low = 0").isEmpty():
            return (edges.select(F.col("u").alias("id"), F.col("v").alias("label"))
                    .union(edges.select("v", "v").distinct()))


def forest(near: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """A representative for each row; ``near[i, j]``: row ``asked[i]`` is linked with row ``j``."""
    n = near.shape[1]
    label = np.arange(n)
    while True:
        low = np.minimum(label[asked], np.where(near, label, n).min(1, initial=n))
        new = np.minimum(label, np.where(near, low[:, None], n).min(0, initial=n))
        if (new == label).all():
            return label
        label = new


def similar_rows(keys: np.ndarray, rows: np.ndarray, n: int, asked: np.ndarray, width: int = 2048) -> np.ndarray:
    """Whether each row of ``asked`` and each of the ``n`` rows have similar enough sets.

    ``keys`` are the rows' distinct shingles. Intersections are products of 0/1 matrices over the
    shingles that several rows have, ``width`` shingles at a time.
    """
    _, column, times = np.unique(keys, return_inverse=True, return_counts=True)
    several = times > 1
    number = np.cumsum(several) - 1
    kept = np.flatnonzero(several[column])
    kept = kept[np.argsort(column[kept], kind="stable")]
    column, owner = number[column[kept]], rows[kept]
    both = np.zeros((len(asked), n), np.float32)
    for first in range(0, int(several.sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        has = np.zeros((n, column[b - 1] - first + 1), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        both += has[asked] @ has.T
    size, both = np.bincount(rows, minlength=n), both.astype(np.int64)
    return 100 * both >= MIN_PERCENT * (size[asked][:, None] + size - both)


def _links_of_rest(stars: DataFrame, labels: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` of the members that their star's centre is not connected with.

    ``stars`` has ``centre, id`` for each member, the centre included. A star's members are dealt into
    blocks twice, once those left apart and once all; a cell is one block of each.
    """
    label = lambda name: F.coalesce(f"label_{name}", name)
    of = lambda name: labels.select(F.col("id").alias(name), F.col("label").alias(f"label_{name}"))
    members = (stars.join(of("id"), "id", "left").join(of("centre"), "centre", "left")
               .join(texts.select(F.col("doc_id").alias("id"), "chars"), "id")
               .select("centre", "id", "chars", (label("id") != label("centre")).alias("apart")))
    blocks = lambda rows: F.ceil(F.greatest(F.sum(F.when(rows, F.col("chars"))) / CELL_CHARS,
                                            F.count_if(rows) / CELL_DOCS)).cast("int")
    sizes = (members.groupBy("centre").agg(blocks(F.col("apart")).alias("n_apart"), blocks(F.lit(True)).alias("n_all"))
             .where("n_apart > 0"))
    deal = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    cell = lambda x, y: F.struct(x.alias("x"), y.alias("y"))
    down = F.transform(F.sequence(F.lit(0), F.col("n_apart") - 1), lambda x: cell(x, deal("n_all")))
    across = F.transform(F.sequence(F.lit(0), F.col("n_all") - 1), lambda y: cell(deal("n_apart"), y))
    cells = F.when(F.col("apart"), F.array_union(down, across)).otherwise(down)
    placed = (members.join(sizes, "centre").select("centre", "id", "apart", F.explode(cells).alias("cell"))
              .hint("merge").join(texts.select(F.col("doc_id").alias("id"), "text"), "id")
              .select("centre", "cell.x", "cell.y", "id", "apart", "text"))

    def compare(cell: pa.Table) -> pa.Table:
        ids, keys, rows = cell["id"].combine_chunks(), [], []
        for part in T.slices(cell["text"].combine_chunks()):
            own, starts = shingle_sets(part)
            keys.append(own)
            rows.append(np.repeat(np.arange(part.first, part.last), np.diff(starts)))
        asked = np.flatnonzero(cell["apart"].to_numpy())
        label = forest(similar_rows(np.concatenate(keys), np.concatenate(rows), len(ids), asked), asked)
        linked = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids.take(pa.array(label[linked])), "b": ids.take(pa.array(linked))})

    id_type = stars.schema["id"].dataType.simpleString()
    return placed.groupBy("centre", "x", "y").applyInArrow(compare, f"a {id_type}, b {id_type}")


def find_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id of the document's component, whose document is the one kept.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = _stored(_signatures(docs), "signatures")
    sets = (signed.where("n_shingles > 0").groupBy("set_key")
            .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")))
    entries = sets.select("id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("centre"), F.max("id").alias("last")).where("centre < last")
    stars = _stored(entries.join(shared.select("bucket", "centre"), "bucket").select("centre", "id").distinct(), "stars")
    texts = _stored(docs.join(stars.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id")
                    .withColumn("chars", F.length("text")), "texts")

    pairs = stars.where("id != centre").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    labels = _stored(connected_components(_stored(_confirm(pairs, texts), "links")), "labels")
    further = _stored(_links_of_rest(stars, labels, texts), "links")
    if not further.isEmpty():
        labels = connected_components(labels.union(further))

    of_set = (sets.select("set_key", "id").join(labels, "id", "left")
              .select("set_key", F.coalesce("label", "id").alias("id")))
    return (signed.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each component the document of smallest id stays."""
    gone = find_components(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)
