"""Exact seeded sampling and bounded top-n selection without single-task windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.operators.broadcasting import bounded_broadcast


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], key: Column, n: int,
                    tie_col: str) -> DataFrame:
    """Rows with the n smallest ``key`` values per group (ties by ``tie_col``).

    ``key`` must be uniform on [0, 1), such as a seeded key hash. A first pass keeps
    rows below a per-group threshold sized for about 4 n survivors, so the final
    ranking window sees a bounded number of rows per group even when a group holds
    most of the table. A group with too few survivors is rerun with no threshold,
    which keeps the result exact.
    """
    groups = list(group_cols) or ["_all"]
    keyed = df.withColumn("_key", key)
    if not group_cols:
        keyed = keyed.withColumn("_all", F.lit(0))
    sizes = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("_gn"))
    sizes = sizes.withColumn("_cut", F.least(F.lit(1.0), F.lit(4.0 * n + 64) / F.col("_gn")))
    # One row per group, broadcast after its size is measured.
    sizes = bounded_broadcast(sizes)
    cut = keyed.join(sizes, on=groups, how="inner")
    first = cut.filter(F.col("_key") < F.col("_cut"))
    got = first.groupBy(*groups).agg(F.count(F.lit(1)).alias("_got"))
    short = (sizes.join(got, on=groups, how="left")
                  .filter(F.coalesce(F.col("_got"), F.lit(0)) < F.least(F.col("_gn"), F.lit(n)))
                  .select(*groups))
    short = bounded_broadcast(short)
    retry = cut.join(short, on=groups, how="left_semi")
    candidates = first.join(short, on=groups, how="left_anti").unionByName(retry)
    w = Window.partitionBy(*groups).orderBy(F.col("_key"), F.col(tie_col))
    out = (candidates.withColumn("_rn", F.row_number().over(w))
                     .filter(F.col("_rn") <= n)
                     .drop("_key", "_gn", "_cut", "_rn"))
    return out.drop("_all") if not group_cols else out
