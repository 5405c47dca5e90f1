"""Shards of near-equal byte size in which equal texts stay together.

Longest-processing-time scheduling: the groups of equal texts, largest first, go to the
least-loaded shard, which a heap yields. Groups larger than a small share of one shard are
scheduled one by one; there can be only so many of them. The rest are dealt by hash into a
fixed number of bundles, scheduled by the same rule, so the driver handles a bounded number
of items for any input.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.session import stored

BUNDLES = 8192
LARGE_SHARE = 1000
ROWS_A_WINDOW = 20_000


def longest_first(sizes: list[tuple], n_shards: int) -> dict:
    """Shard of each (item, size): the largest item first, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = {}
    for item, size in sorted(sizes, key=lambda s: (-s[1], s[0])):
        load, shard = loads[0]
        shards[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return shards


def assign_shards(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text and 1) and ``shard`` (0 to n_shards - 1).

    Rows with a null text form one group of size 1 each. Columns named size or shard are
    replaced. The text is read once for its size and hash; no row of it is shuffled.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    groups = stored(docs.select(F.xxhash64("text").alias("_group"), size.alias("size")).groupBy("_group").agg(F.sum("size").alias("size")),
                    "text-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * F.lit(n_shards * LARGE_SHARE) > F.lit(total)
    bundle = F.pmod("_group", F.lit(BUNDLES))
    alone = [tuple(r) for r in groups.where(large).collect()]
    bundles = [tuple(r) for r in groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size")).collect()]
    items = [((1, g), s) for g, s in alone] + [((0, b), s) for b, s in bundles]
    shards = longest_first(items, n_shards)
    of_group = spark.createDataFrame([(g, s) for (k, g), s in shards.items() if k], "_group long, _alone int")
    of_bundle = spark.createDataFrame([(b, s) for (k, b), s in shards.items() if not k], "_bundle long, _bundled int")
    return (docs.drop("size", "shard").withColumn("size", size).withColumn("_group", F.xxhash64("text")).withColumn("_bundle", bundle)
            .join(F.broadcast(of_group), "_group", "left").join(F.broadcast(of_bundle), "_bundle", "left")
            .withColumn("shard", F.coalesce("_alone", "_bundled")).drop("_group", "_bundle", "_alone", "_bundled"))


def with_slots(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``slot``: positions 0, 1, 2, ... within each shard.

    Rows are numbered inside windows of about ``ROWS_A_WINDOW`` rows, chosen by the hash of
    ``key``, and a table of the windows' row counts gives where each window starts.
    """
    rows = stored(rows, "sharded")
    n_windows = rows.count() // ROWS_A_WINDOW + 32
    rows = rows.withColumn("_window", F.pmod(F.xxhash64(key), F.lit(n_windows)))
    counts = rows.groupBy("shard", "_window").count()
    starts = counts.select("shard", "_window", F.expr(
        "coalesce(sum(count) over (partition by shard order by _window rows between unbounded preceding and 1 preceding), 0)").alias("_start"))
    others = ", ".join(f"`{c}`" for c in rows.columns if c not in (key, "shard", "_window"))
    place = F.expr(f"row_number() over (partition by shard, _window order by `{key}`, {others})")
    return (rows.withColumn("_place", place).join(starts, ["shard", "_window"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_window", "_place", "_start"))
