"""Connected components of a graph too large for one machine, and of a small one within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in the ``(a, b)`` edges: the smallest id it can reach.

    Every id points to a smaller one it is linked with, or to itself. Each round points ids
    and what they point to at the smallest target among their neighbours, then halves all
    paths, until nothing changes. Only counts reach the driver. Rows with a null are ignored.
    """
    links = edges.where("a <> b")
    links = staged(links.union(links.select("b", "a")).distinct())
    targets = staged(links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("up"), F.least("id", "b").alias("top")))
    while True:
        ends = targets.select(F.col("id").alias("b"), F.col("top").alias("near"))
        nearest = links.join(ends, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        seen = staged(targets.join(nearest, "id").select("id", "up", F.least("top", "near").alias("near")))
        moved = seen.select("id", "near").union(seen.select(F.col("up").alias("id"), "near"))
        moved = staged(moved.groupBy("id").agg(F.min("near").alias("up")))
        above = moved.select(F.col("id").alias("up"), F.col("up").alias("top"))
        following = staged(moved.join(above, "up").select("id", "up", "top"))
        before = targets.agg(F.sum(F.xxhash64("id", "top").cast("decimal(38,0)"))).first()[0]
        after = following.agg(F.sum(F.xxhash64("id", "top").cast("decimal(38,0)")), F.count(F.when(F.col("up") != F.col("top"), 1))).first()
        targets = following
        if (before, 0) == tuple(after) or before is None:
            return targets.select("id", F.col("top").alias("component"))


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``size`` items can reach over the given pairs."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        following = root.copy()
        for side in (a, b, root[a], root[b]):
            np.minimum.at(following, side, low)
        following = following[following]
        if np.array_equal(following, root):
            return root
        root = following


def in_block_pairs(members: DataFrame, item: str, block: int) -> DataFrame:
    """Deal buckets of any size out to tasks that hold two blocks of a bucket each.

    ``members`` has ``bucket`` and its ``size``. A row gets its ``own`` block and is copied
    to each pair ``(left, right)`` that its block is in, so every two rows of a bucket meet,
    and no task holds more than about twice ``block`` rows.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    rows = members.withColumn("own", F.pmod(F.xxhash64(item), blocks).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other")).drop("other", "size")
