"""Groups of ids that a chain of links joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.session import work_dir


def _towards_smallest(links: DataFrame, smaller_too: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest id among the node and its neighbours: the larger
    neighbours, or with ``smaller_too`` the node itself and its smaller neighbours."""
    if smaller_too:
        near = links
        moved = lambda ties: ties.select("high", "least").union(ties.select(F.col("low").alias("high"), "least"))
    else:
        near = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        moved = lambda ties: ties.where("low > high").select(F.col("low").alias("high"), "least")
    least = near.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    return moved(near.join(least, "high")).where("high != least").select("high", F.col("least").alias("low")).distinct()


def linked_groups(links: DataFrame, a: str, b: str) -> DataFrame:
    """``member, first``: every id that has a link to another one, with the smallest id of its group.

    Each round ties ids closer to the smallest one they can see, so the number of rounds grows with the
    logarithm of the longest chain. A round's links are written to the work folder, which keeps
    lineage short and survives lost executors; no group is ever held by one task.
    """
    spark = links.sparkSession
    state, links = None, (links.where(F.col(a) != F.col(b))
                          .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while True:
        path = work_dir(spark, "links")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        found = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("high").alias("member"), F.col("low").alias("first")).union(
                links.select(F.col("low").alias("member"), F.col("low").alias("first")).distinct())
        state = found
        links = _towards_smallest(_towards_smallest(links, smaller_too=False), smaller_too=True)
