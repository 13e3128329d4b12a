"""Removal of passages that several documents share, found as runs of whole lines.

A passage is a run of lines with ``PASSAGE_WORDS`` words or more. From every line that has words
the shortest such run that begins there is taken, and the shortest that ends there. Which runs these
are depends on their own lines only, so any passage that two documents share holds the same runs in
both, and together they cover it from its first line to its last, however long its lines are.

A run that occurs in several documents stays in the document with the smallest id; its lines are
removed from the others. Runs meet by two independent 64-bit hashes of their text. Repeats inside
one document stay. Null and empty texts, and rows with a null id, are returned as they are; a
document whose every line is removed keeps its row, with an empty text.

Only DataFrame functions are used. Every group is summed in the reading tasks first, so a passage in
very many documents costs one row a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSAGE_WORDS = 50


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its lambdas read it."""
    return F.transform(F.array(value), body)[0]


def text_runs(text: Column) -> Column:
    """Array of the runs of a text: numbers, from 0, of their ``first`` and ``last`` line, and two hashes."""
    def spans(line_of: Column) -> Column:
        """First line * 2^32 + last line of each run, from the line number of every word in order."""
        at, reach = lambda w: F.get(line_of, w), PASSAGE_WORDS - 1
        begins = F.filter(F.sequence(F.lit(0), F.size(line_of) - 1), lambda w: (w + reach < F.size(line_of)) & (
            ~at(w).eqNullSafe(at(w - 1)) | ~at(w + reach).eqNullSafe(at(w + reach + 1))))
        return F.array_distinct(F.transform(begins, lambda w: F.shiftleft(at(w).cast("long"), 32) + at(w + reach)))

    def hashed(lines: Column, span: Column) -> Column:
        first, last = F.shiftright(span, 32).cast("int"), span.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")
        return _let(F.array_join(F.slice(lines, first + 1, last - first + 1), "\n"), lambda run: F.struct(
            first.alias("first"), last.alias("last"), F.xxhash64(run).alias("hash"), F.xxhash64(F.lit(1), run).alias("check")))

    words = lambda line: F.regexp_count(line, F.lit(r"\S+"))
    return _let(F.split(text, "\n"), lambda lines:
                _let(F.flatten(F.transform(lines, lambda line, k: F.array_repeat(k, words(line)))), lambda line_of:
                     F.transform(spans(line_of), lambda span: hashed(lines, span))))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``removed``: numbers, from 0, of the lines in passages that an earlier document has too."""
    texts = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    runs = texts.select("doc_id", F.inline(text_runs(F.col("text"))))
    shared = (runs.groupBy("hash", "check").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
              .where("earliest < latest").select("hash", "check", "earliest"))
    return (runs.join(shared, ["hash", "check"]).where("doc_id != earliest")
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("removed")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   count_col: str | None = None) -> DataFrame:
    """``docs`` with shared passages removed from the text, all other columns unchanged.

    ``count_col`` names an additional column with the number of lines removed.
    """
    repeats = find_repeats(docs, id_col, text_col).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    rows = docs.select(F.struct("*").alias("row")).join(repeats, F.col(f"row.{id_col}") == F.col("_id"), "left")
    text, removed = F.col(f"row.{text_col}"), F.col("_removed")
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    rest = _let(F.split(text, "\n"), lambda lines: F.array_join(F.transform(kept(lines), lambda k: F.get(lines, k)), "\n"))
    text = F.when(removed.isNull(), text).otherwise(rest)
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]
    if count_col:
        columns.append(F.when(removed.isNull(), 0).otherwise(F.size(removed)).alias(count_col))
    return rows.select(*columns)
