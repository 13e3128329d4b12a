"""Table operators shared by the curation and report plans: joins, pivots, ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from padron import defaults


def checked_broadcast(lookup: DataFrame, bound: DataFrame | None = None,
                      max_rows: int = defaults.BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks a lookup for broadcast once its size is proven small.

    The proof is an exact row count of ``bound`` (the lookup itself by default), a table
    known to have at least as many rows as the lookup, so a cheap count of a small input can
    vouch for a lookup derived from it. Beyond ``max_rows`` the lookup is returned unmarked
    and the join falls back to a shuffle, where adaptive execution splits skewed keys.
    """
    rows = (lookup if bound is None else bound).count()
    return F.broadcast(lookup) if rows <= max_rows else lookup


def pivot_periods(df: DataFrame, index: Sequence[str], period: str, value: str,
                  periods: Sequence[int], prefix: str = "") -> DataFrame:
    """Long to wide: one column per listed period holding the summed value, null where the
    index has no row for that period. Index values seen only in other periods keep a row.
    """
    cols = [F.sum(F.when(F.col(period) == F.lit(p), F.col(value))).cast("bigint")
            .alias(f"{prefix}{p}") for p in periods]
    return df.groupBy(*index).agg(*cols)


def null_safe_semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``keys``; a null matches a null member.

    No broadcast is forced: adaptive execution measures the distinct members once they are
    computed and broadcasts them only below its threshold, else the join shuffles."""
    members = keys.select(F.col(on).alias("_member")).distinct()
    return df.join(members, df[on].eqNullSafe(members["_member"]), "left_semi")


def rank_by_peak(series: DataFrame, key: str, value: str) -> DataFrame:
    """One row per key with ``peak`` = its largest value and ``rank`` = 1..n by peak
    descending, ties by key ascending with null last (a null key is one member).

    The ranking is a global order, so it runs as one unpartitioned window over the keys;
    callers pass a series whose keys are few (one per cause category), never a fact table.
    """
    peaks = series.groupBy(key).agg(F.max(value).cast("bigint").alias("peak"))
    order = Window.orderBy(F.desc_nulls_last("peak"), F.asc_nulls_last(key))
    return peaks.withColumn("rank", F.row_number().over(order).cast("int"))


def split_halves(ranked: DataFrame, rank: str = "rank") -> DataFrame:
    """Tier 1 for the first floor(n / 2) ranks, tier 2 for the rest (an odd middle member
    goes to tier 2)."""
    n = F.count(F.lit(1)).over(Window.partitionBy())
    return ranked.withColumn(
        "tier", F.when(F.col(rank) <= F.floor(n / F.lit(2)), F.lit(1)).otherwise(F.lit(2))
        .cast("int"))


def append_unknown_member(dim: DataFrame, key: str, row: dict) -> DataFrame:
    """Appends one literal row to a dimension and fails the job if its key already occurs."""
    taken = F.raise_error(F.concat(F.lit(f"{key} already holds the unknown member "),
                                   F.lit(str(row[key]))))
    checked = dim.select(*[
        (F.when(F.col(key) == F.lit(row[key]), taken.cast(dim.schema[key].dataType))
         .otherwise(F.col(key)).alias(key)) if c == key else F.col(c)
        for c in dim.columns])
    extra = dim.sparkSession.createDataFrame([tuple(row[c] for c in dim.columns)], dim.schema)
    return checked.unionByName(extra)
