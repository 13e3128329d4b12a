"""Merkle manifest of a document table: one root digest, and for each document a proof that it belongs.

A document's leaf is a digest of its fields. The leaves of a source, in order of their ids, form a tree:
``FANOUT`` neighbouring digests are joined and hashed until one is left, the source's root. The roots of
the sources form a tree in the same way, whose root stands for the whole table. A proof lists, for each
step from leaf to root, the digests before and after the one that is being proven.

A leaf's rank in its source, written in base ``FANOUT``, is its way to the root. ``DIGITS`` digits at a time
are grouped away, the last first, and each group nests its members in a struct. A nest holds one block of
at most ``FANOUT ** DIGITS`` digests, whatever the size of its source; the digests of the blocks are the
next tree's leaves. The way back unfolds each block by transform and explode, and its members' proofs come
out whole. A block meets its own proof in a grouping, not a join, so null sources need no special care.

Null fields have a mark of their own, and null sources come first. Rows of equal id are ordered by their
leaf. An empty table has no rows and no root. Intermediate tables go to the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.llm import text as T

FANOUT, DIGITS = 16, 3
BLOCK = FANOUT ** DIGITS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before:string,after:string>>"


def field_digest(*fields: Column) -> Column:
    """SHA-256 in hex over all fields: ``-`` for a null, else the UTF-8 byte count, ``:`` and the value."""
    mark = lambda value: F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
    return F.sha2(F.concat(*[F.coalesce(mark(x.cast("string")), F.lit("-")) for x in fields]), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a digest leads to by the steps of its proof."""
    return F.aggregate(steps, digest, lambda h, step: F.sha2(F.concat(step["before"], h, step["after"]), 256))


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with ``rank``, from 0, within each ``tree`` by ``order``, nulls first.

    The rows are dealt to tasks by range, so a tree of any size spreads over many. Each task numbers its
    own rows. Then one row per task tells how many rows of its first tree lie in the tasks before.
    """
    keys = [F.asc_nulls_first(c) for c in ("tree", *order)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, place, first, tree = TaskContext.get().partitionId(), 0, 0, True, None
        for batch in batches:
            places, firsts = [], []
            for value in batch.column("tree").to_pylist():
                if value != tree:
                    first, place, tree = not number and not places, 0, value
                places.append(place)
                firsts.append(first)
                place += 1
            n = batch.num_rows
            columns = [pa.array([part] * n, pa.int32()), pa.array(range(number, number + n), pa.int64()),
                       pa.array(places, pa.int64()), pa.array(firsts, pa.bool_())]
            number += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    added = ["part", "number", "place", "first"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    rows = T.stored(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .mapInArrow(run, f"{schema}, part int, number long, place long, first boolean"), "ranks")
    ends = (rows.groupBy("part").agg(F.min_by(F.struct("tree"), "number").alias("begins"),
                                     F.max_by(F.struct("tree", "place", "first"), "number").alias("ends"))
            .orderBy("part").collect())
    before, tree, total = [], None, 0
    for row in ends:
        skipped = total if row.begins.tree == tree else 0
        before.append((row.part, skipped))
        tree, total = row.ends.tree, row.ends.place + 1 + (skipped if row.ends.first else 0)
    skipped = nodes.sparkSession.createDataFrame(before, "part int, before long")
    return (rows.join(F.broadcast(skipped), "part")
            .select(*nodes.columns, (F.col("place") + F.when(F.col("first"), F.col("before")).otherwise(0)).alias("rank")))


def _nest(nodes: DataFrame) -> DataFrame:
    """``tree, block, node``: blocks of digests, nested digit by digit of their rank.

    A nested node has its ``digest``, its ``kids`` and its ``apex``: the digest of the last node below, itself
    included, that has several kids. Above it a tree only repeats itself, so the top node's apex is the root.
    """
    digits = [F.floor(F.col("rank") / FANOUT ** k % FANOUT).cast("int").alias(f"digit{k}") for k in range(DIGITS)]
    inner = [c for c in nodes.columns if c not in ("tree", "rank")]
    rows = nodes.select("tree", F.floor(F.col("rank") / BLOCK).alias("block"), *digits, F.struct(*inner).alias("node"))
    rows = rows.repartition("tree", "block")
    for k in range(DIGITS):
        above = [f"digit{j}" for j in range(k + 1, DIGITS)]
        kids = F.sort_array(F.collect_list(F.struct(f"digit{k}", "node")))
        rows = rows.groupBy("tree", "block", *above).agg(F.transform(kids, lambda kid: kid["node"]).alias("kids"))
        rows = rows.withColumn("digest", F.sha2(F.array_join(F.col("kids.digest"), ""), 256))
        only = F.col("kids")[0]["apex" if k or "apex" in inner else "digest"]
        apex = F.when(F.size("kids") == 1, only).otherwise(F.col("digest")).alias("apex")
        rows = rows.select("tree", "block", *above, F.struct("digest", apex, "kids").alias("node"))
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of those blocks, and so on until each tree has one."""
    last = nodes.agg(F.max("rank")).first()[0] or 0
    levels = []
    while True:
        levels.append(T.stored(_nest(nodes), "blocks"))
        last //= BLOCK
        if not last:
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("rank"), "node.digest", "node.apex")


def _unfold(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``tree, rank, node, steps, top`` for every node that ``_climb`` got. ``tops`` has ``tree, top``."""
    above = tops.select("tree", F.lit(0).cast("long").alias("rank"), F.array().cast(_STEPS).alias("steps"), "top")
    some = lambda name: F.any_value(name, F.lit(True)).alias(name)
    for blocks in reversed(levels):
        both = blocks.withColumnRenamed("block", "rank").unionByName(above, allowMissingColumns=True)
        rows = both.groupBy("tree", "rank").agg(some("node"), some("steps"), some("top"))
        for _ in range(DIGITS):
            kids, steps = F.col("node.kids"), F.col("steps")
            joined = lambda first, n: F.array_join(F.slice(F.col("node.kids.digest"), first, n), "")

            def lower(kid: Column, i: Column) -> Column:
                step = F.struct(joined(F.lit(1), i).alias("before"), joined(i + 2, F.lit(FANOUT)).alias("after"))
                # A lone node at the top of a tree is not hashed again.
                own = F.when((F.size(steps) == 0) & (F.size(kids) == 1), steps).otherwise(F.concat(F.array(step), steps))
                return F.struct((F.col("rank") * FANOUT + i).alias("rank"), kid.alias("node"), own.alias("steps"))

            rows = rows.select("tree", "top", F.inline(F.transform(kids, lower)))
        above = rows.select("tree", "rank", "steps", "top")
    return rows


def prove_documents(docs: DataFrame, copy_col: str | None = None) -> DataFrame:
    """``doc_id, leaf, steps, subroot, root``: each document's leaf and proof, and where it leads to.

    ``docs`` has the columns ``FIELDS``. ``copy_col`` names another text column, such as the text received
    by another store; ``copy_leaf`` is then the leaf with that text, which ``fold`` can check by the proof.
    """
    fields = [F.col(c) for c in FIELDS]
    copied = field_digest(*fields[:-1], F.col(copy_col)) if copy_col else F.lit(None).cast("string")
    leaf = field_digest(*fields)
    leaves = docs.select(F.col("source").alias("tree"), leaf.alias("digest"), F.col("doc_id").alias("id"),
                         (F.when(~F.col("text").eqNullSafe(F.col(copy_col)), copied) if copy_col else copied).alias("copy"))
    levels = _climb(_numbered(T.stored(leaves, "leaves"), "id", "digest"))

    roots = levels[-1].select(F.lit("").alias("tree"), F.col("node.apex").alias("digest"), F.col("tree").alias("source"))
    above = _climb(_numbered(T.stored(roots, "roots"), "source"))
    proven = _unfold(above, above[-1].select("tree", F.col("node.apex").alias("top")))
    tops = proven.select(F.col("node.source").alias("tree"), F.struct(
        F.col("node.digest").alias("subroot"), F.col("top").alias("root"), "steps").alias("top"))
    found = _unfold(levels, T.stored(tops, "roots"))
    columns = ["doc_id", "leaf", "steps", "subroot", "root"] + (["copy_leaf"] if copy_col else [])
    return found.select(
        F.col("node.id").alias("doc_id"), F.col("node.digest").alias("leaf"),
        F.concat("steps", "top.steps").alias("steps"), "top.subroot", "top.root",
        F.coalesce("node.copy", "node.digest").alias("copy_leaf")).select(*columns)
