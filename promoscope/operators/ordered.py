"""Distributed ordered scan: exact positions, running sums and quantiles.

A window ordered over a whole table (or over one of a few large groups) runs in a
single task. Instead the rows are range-partitioned and sorted by Spark's global
sort, which samples the full sort key (tie-breakers included) so partitions stay
balanced even when values tie. The sorted rows are checkpointed, each partition's
row counts and sums are totalled into a table with one row per (partition, group),
and its exclusive prefix sums become per-partition offsets. A row's position is its
partition offset plus its index inside the partition.

Groups must be few (scenarios, model versions); for many small groups use an
ordinary window partitioned by the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.operators.broadcasting import bounded_broadcast
from promoscope.session import checkpoint


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def ordered_positions(df: DataFrame, group_cols: Sequence[str], order_exprs: Sequence[Column],
                      sum_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``_pos`` (0-based position inside its group in the given order), ``_n``
    (group size) and, for each column c of ``sum_cols``, ``_cum_c``: the inclusive
    running sum of c in that order. Order expressions must make the order total
    (end with a unique key) for positions to be reproducible.
    """
    groups = _names(group_cols)
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_exprs)
    tagged = (df.orderBy(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = checkpoint(tagged)
    tagged = tagged.withColumn(
        "_lidx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))

    stat_aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_lidx").alias("_first")]
    stat_aggs += [F.sum(F.col(c)).alias(f"_psum_{c}") for c in sum_cols]
    stats = tagged.groupBy("_pid", *groups).agg(*stat_aggs)
    # The stats table has at most (#partitions + #groups) rows.
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    stats = stats.select(
        "_pid", *groups, "_first",
        F.coalesce(F.sum("_cnt").over(prior), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias("_n"),
        *[F.coalesce(F.sum(f"_psum_{c}").over(prior), F.lit(0)).alias(f"_off_{c}")
          for c in sum_cols],
    )
    joined = tagged.join(stats, on=["_pid", *groups], how="inner") if groups else \
        tagged.join(stats, on=["_pid"], how="inner")
    out = joined.withColumn("_pos", F.col("_offset") + F.col("_lidx") - F.col("_first"))
    if sum_cols:
        wl = (Window.partitionBy("_pid", *groups).orderBy("_lidx")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for c in sum_cols:
            out = out.withColumn(f"_cum_{c}", F.col(f"_off_{c}") + F.sum(F.col(c)).over(wl))
    drop = ["_pid", "_mid", "_lidx", "_first", "_offset"] + [f"_off_{c}" for c in sum_cols]
    return out.drop(*drop)


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n values sorted ascending and probability p, h = (n - 1) p and the result is
    v[floor h] + (h - floor h) (v[ceil h] - v[floor h]). Rows with a null value are
    skipped. Returns (group..., p, value).

    Equal values are first counted together (a map-side combined aggregation), so the
    ordered scan runs over distinct values only; each distinct value covers a range of
    positions, and the few target positions per group are matched against that range on
    the value's own row.
    """
    given = _names(group_cols)
    groups = given or ["_all"]
    v = F.col(value_col).cast("double")
    src = df if given else df.withColumn("_all", F.lit(0))
    base = src.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = base.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    pos = ordered_positions(counts, groups, [F.col("_v").asc()], sum_cols=["_c"])
    sizes = pos.groupBy(*groups).agg(F.sum("_c").alias("_total"))
    targets = sizes.select(*groups, F.array(*[
        F.struct(F.lit(float(p)).alias("p"),
                 F.floor((F.col("_total") - 1) * F.lit(float(p))).cast("long").alias("lo"),
                 F.ceil((F.col("_total") - 1) * F.lit(float(p))).cast("long").alias("hi"),
                 ((F.col("_total") - 1) * F.lit(float(p))
                  - F.floor((F.col("_total") - 1) * F.lit(float(p)))).alias("frac"))
        for p in probs]).alias("_targets"))
    # One row per group, broadcast after its size is measured.
    j = pos.join(bounded_broadcast(targets), groups, "inner")
    start_pos = F.col("_cum__c") - F.col("_c")
    covers = F.filter("_targets", lambda t: ((t.getField("lo") >= start_pos) & (t.getField("lo") < F.col("_cum__c")))
                      | ((t.getField("hi") >= start_pos) & (t.getField("hi") < F.col("_cum__c"))))
    hits = j.select(*groups, "_v", start_pos.alias("_s"), F.col("_cum__c").alias("_e"),
                    F.explode(covers).alias("t"))
    is_lo = (F.col("t.lo") >= F.col("_s")) & (F.col("t.lo") < F.col("_e"))
    is_hi = (F.col("t.hi") >= F.col("_s")) & (F.col("t.hi") < F.col("_e"))
    out = hits.groupBy(*groups, F.col("t.p").alias("p")).agg(
        F.max(F.when(is_lo, F.col("_v"))).alias("_vlo"), F.max(F.when(is_hi, F.col("_v"))).alias("_vhi"),
        F.first("t.frac").alias("_frac"))
    return out.select(*given, "p",
                      (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("value"))


def narrowed_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float],
                       per_unit: int = 64) -> DataFrame:
    """``exact_quantiles`` of a table that is large but cheap to compute again.

    A first pass counts the values in bins (of width 1/``per_unit`` in asinh of the value). A
    second keeps only values in the bins that hold the wanted positions, so the ordered scan
    runs over a small share of the rows. A single value may still fill a bin; equal values are
    counted together.
    """
    groups = _names(group_cols)
    v = F.col(value_col).cast("double")
    base = df.select(*groups, v.alias("_v")).filter(F.col("_v").isNotNull() & ~F.isnan("_v")) \
             .withColumn("_bin", F.floor(F.asinh("_v") * per_unit))
    counts = checkpoint(base.groupBy(*groups, "_bin").agg(F.count(F.lit(1)).alias("_c")))
    # A group has as many rows here as bins.
    w = Window.partitionBy(*groups)
    upto = F.sum("_c").over(w.orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bins = counts.select(*groups, "_bin", "_c", (upto - F.col("_c")).alias("_before"), F.sum("_c").over(w).alias("_total"))
    places = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.lit(up).alias("up"),
                                (F.ceil if up else F.floor)((F.col("_total") - 1) * F.lit(float(p))).alias("at"))
                       for p in probs for up in (False, True)])
    held = F.filter(places, lambda t: (t.getField("at") >= F.col("_before")) & (t.getField("at") < F.col("_before") + F.col("_c")))
    wanted = checkpoint(bins.withColumn("_at", held).filter(F.size("_at") > 0))
    inside = base.join(bounded_broadcast(wanted.select(*groups, "_bin")), [*groups, "_bin"], "left_semi")
    values = inside.groupBy(*groups, "_bin", "_v").agg(F.count(F.lit(1)).alias("_c"))
    pos = ordered_positions(values, [*groups, "_bin"], [F.col("_v").asc()], sum_cols=["_c"])
    last = F.col("_before") + F.col("_cum__c")
    found = pos.join(bounded_broadcast(wanted.drop("_c")), [*groups, "_bin"]).select(
        *groups, "_v", "_total",
        F.explode(F.filter("_at", lambda t: (t.getField("at") < last) & (t.getField("at") >= last - F.col("_c")))).alias("t"))
    ends = found.groupBy(*groups, F.col("t.p").alias("p")).agg(
        F.max(F.when(~F.col("t.up"), F.col("_v"))).alias("_lo"), F.max(F.when(F.col("t.up"), F.col("_v"))).alias("_hi"),
        F.first("_total").alias("_total"))
    h = (F.col("_total") - 1) * F.col("p")
    return ends.select(*groups, "p", (F.col("_lo") + (h - F.floor(h)) * (F.col("_hi") - F.col("_lo"))).alias("value"))
