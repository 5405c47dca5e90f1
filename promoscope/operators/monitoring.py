"""Weekly model monitoring over a scored log: calibration, ranking quality, feature
drift, overlap, and a launch gate.

Calibration and overlap need only sums per (model, week, bin) or (week, treatment),
which a streaming aggregation can maintain (see ``promoscope.streaming``); the
functions here finish those sums. Ranking and drift need ranks and run in batch over
the ingested log. Weeks start on Monday (UTC).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from promoscope.operators.causal import clipped
from promoscope.operators.evaluation import average_precision
from promoscope.operators.ordered import exact_quantiles, ordered_positions

BASELINE_START = dt.date(2026, 1, 5)
BASELINE_END = dt.date(2026, 1, 26)
BRIER_ALERT = 0.02
ECE_WARN = 0.05
ECE_ALERT = 0.08
PSI_ALERT = 0.2
PSI_FLOOR = 1e-4
AP_DROP = 0.05
ESS_SHARE = 0.1
DRIFT_FEATURES = ("recency", "history")


def week_of(ts: Column | str) -> Column:
    """Monday (UTC) of the week holding a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.date_trunc("week", c))


def is_baseline(week: Column, start: dt.date = BASELINE_START, end: dt.date = BASELINE_END) -> Column:
    return (week >= F.lit(start)) & (week <= F.lit(end))


def calibration_bin(score: Column) -> Column:
    """Ten fixed bins [0, 0.1), ..., [0.9, 1]."""
    return F.least(F.floor(score * 10).cast("int"), F.lit(9))


def calibration_sums(scored: DataFrame, week_col: str = "week") -> DataFrame:
    """Additive sums per (model, week, bin): rows, score, outcome and squared error."""
    r = scored.filter(F.col("score").isNotNull() & F.col("conversion").isNotNull())
    return r.groupBy("model_version", week_col, calibration_bin(F.col("score")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"), F.sum("conversion").alias("y"),
        F.sum(F.pow(F.col("score") - F.col("conversion"), 2)).alias("se"))


def _brier_ece(sums: DataFrame, keys: list[str]) -> DataFrame:
    per_bin = sums.groupBy(*keys, "bin").agg(F.sum("n").alias("n"), F.sum("s").alias("s"),
                                             F.sum("y").alias("y"), F.sum("se").alias("se"))
    g = per_bin.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("se").alias("se"),
        F.sum(F.abs(F.col("s") - F.col("y"))).alias("gap"))
    # sum_b n_b/n |mean score_b - rate_b| = sum_b |s_b - y_b| / n
    return g.select(*keys, "n", (F.col("se") / F.col("n")).alias("brier"), (F.col("gap") / F.col("n")).alias("ece"))


def calibration_monitor(sums: DataFrame, week_col: str = "week") -> DataFrame:
    """Weekly Brier and ECE per model with alerts against the model's baseline weeks."""
    weekly = _brier_ece(sums, ["model_version", week_col])
    base = _brier_ece(sums.filter(is_baseline(F.col(week_col))), ["model_version"]).select(
        "model_version", F.col("brier").alias("b_brier"), F.col("ece").alias("b_ece"))
    j = weekly.join(base, "model_version", "left")
    def alert(metric, base_col, margin):
        return F.coalesce(F.col(metric) > F.col(base_col) + F.lit(margin), F.lit(False))
    return j.select("model_version", F.col(week_col).alias("week"), F.col("n").cast("bigint"), "brier", "ece",
                    alert("brier", "b_brier", BRIER_ALERT).alias("brier_alert"),
                    alert("ece", "b_ece", ECE_WARN).alias("ece_warn"),
                    alert("ece", "b_ece", ECE_ALERT).alias("ece_alert"))


def ranking_monitor(scored: DataFrame, week_col: str = "week") -> DataFrame:
    """Weekly average precision per model; alert on a fall of 0.05 from the previous
    calendar week of the same model."""
    r = scored.filter(F.col("score").isNotNull() & F.col("conversion").isNotNull())
    n = r.groupBy("model_version", week_col).agg(F.count(F.lit(1)).alias("n"))
    ap = average_precision(r, "conversion", "score", ["model_version", week_col])
    j = n.join(ap, ["model_version", week_col], "left")
    prev = j.select("model_version", F.date_add(F.col(week_col), 7).alias(week_col), F.col("ap").alias("prev_ap"))
    out = j.join(prev, ["model_version", week_col], "left")
    return out.select("model_version", F.col(week_col).alias("week"), F.col("n").cast("bigint"), "ap",
                      F.coalesce((F.col("prev_ap").isNotNull() & (F.col("ap") < F.col("prev_ap") - AP_DROP)),
                                 F.lit(False)).alias("alert"))


def _feature_long(scored: DataFrame, week_col: str, features) -> DataFrame:
    stack = ", ".join(f"'{f}', cast({f} as double)" for f in features)
    return scored.selectExpr("score_id", week_col, f"stack({len(features)}, {stack}) as (feature, v)") \
                 .filter(F.col("v").isNotNull() & ~F.isnan("v"))


def psi_drift(scored: DataFrame, week_col: str = "week", features=DRIFT_FEATURES) -> DataFrame:
    """Weekly population stability index per feature against the baseline weeks.

    Edges are the baseline's 10th..90th percentiles (exact, duplicates merged); shares
    are floored at 1e-4."""
    long = _feature_long(scored, week_col, features)
    base = long.filter(is_baseline(F.col(week_col)))
    q = exact_quantiles(base, ["feature"], "v", [i / 10 for i in range(1, 10)])
    # One small row per feature with its (at most nine) edges.
    edges = q.groupBy("feature").agg(F.array_sort(F.collect_set("value")).alias("_e"))
    j = long.join(F.broadcast(edges), "feature", "inner")
    j = j.withColumn("bin", F.size(F.filter("_e", lambda e: e < F.col("v"))))
    j = j.withColumn("_k", F.size("_e") + 1)
    weekly = j.groupBy("feature", week_col, "bin").agg(F.count(F.lit(1)).alias("c"), F.first("_k").alias("_k"))
    base_bins = j.filter(is_baseline(F.col(week_col))).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("bc"))
    wt = weekly.groupBy("feature", week_col).agg(F.sum("c").alias("n"), F.first("_k").alias("_k"))
    bt = base_bins.groupBy("feature").agg(F.sum("bc").alias("bn"))
    grid = wt.withColumn("bin", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    g = (grid.join(weekly.drop("_k"), ["feature", week_col, "bin"], "left")
             .join(base_bins, ["feature", "bin"], "left").join(bt, "feature", "left"))
    a = F.greatest(F.coalesce(F.col("c"), F.lit(0)) / F.col("n"), F.lit(PSI_FLOOR))
    b = F.greatest(F.coalesce(F.col("bc"), F.lit(0)) / F.col("bn"), F.lit(PSI_FLOOR))
    out = g.groupBy("feature", week_col).agg(F.first("n").alias("n"), F.sum((a - b) * F.log(a / b)).alias("psi"))
    return out.select("feature", F.col(week_col).alias("week"), F.col("n").cast("bigint"), "psi",
                      (F.col("psi") > PSI_ALERT).alias("alert"))


def ks_drift(scored: DataFrame, week_col: str = "week", features=DRIFT_FEATURES) -> DataFrame:
    """Weekly Kolmogorov-Smirnov distance of each feature from its baseline distribution.

    Counts per (feature, week, value) and per (feature, value) for the baseline; the
    distribution functions are running sums per (feature, week) over distinct values,
    and the largest gap is taken over the union of both value sets. Running sums come
    from a distributed ordered scan over distinct values, never a single-task window. The
    distance is null when the log has no baseline week."""
    long = _feature_long(scored, week_col, features)
    wk = long.groupBy("feature", week_col, "v").agg(F.count(F.lit(1)).alias("c"))
    bs = long.filter(is_baseline(F.col(week_col))).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("bc"))
    weeks = wk.select("feature", week_col).distinct()
    # Every week sees its own values and the baseline's values.
    pts = (wk.select("feature", week_col, "v", "c")
             .unionByName(weeks.join(bs.select("feature", "v"), "feature", "inner").withColumn("c", F.lit(0)))
             .groupBy("feature", week_col, "v").agg(F.sum("c").alias("c"))
             .join(bs, ["feature", "v"], "left").withColumn("bc", F.coalesce("bc", F.lit(0))))
    ranked = ordered_positions(pts, ["feature", week_col], [F.col("v").asc()], sum_cols=["c", "bc"])
    tot = ranked.groupBy("feature", week_col).agg(F.sum("c").alias("n"), F.sum("bc").alias("bn"))
    j = ranked.join(tot, ["feature", week_col], "inner")
    gap = F.abs(F.col("_cum_c") / F.col("n") - F.try_divide("_cum_bc", "bn"))
    out = j.groupBy("feature", week_col).agg(F.first("n").alias("n"), F.max(gap).alias("ks"))
    return out.select("feature", F.col(week_col).alias("week"), F.col("n").cast("bigint"), "ks")


def overlap_sums(scored: DataFrame, week_col: str = "week", floor: float = 0.01) -> DataFrame:
    r = scored.filter(F.col("propensity").isNotNull())
    w = F.lit(1.0) / clipped(F.col("propensity"), floor)
    return r.groupBy(week_col, "treatment").agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"),
                                               F.sum(w * w).alias("sw2"))


def overlap_monitor(sums: DataFrame, week_col: str = "week") -> DataFrame:
    """Weekly ESS per assigned treatment; alert when it is below a tenth of the rows."""
    g = sums.groupBy(week_col, "treatment").agg(F.sum("n").alias("n"), F.sum("sw").alias("sw"),
                                               F.sum("sw2").alias("sw2"))
    ess = F.col("sw") * F.col("sw") / F.greatest(F.col("sw2"), F.lit(1e-12))
    return g.select(F.col(week_col).alias("week"), "treatment", F.col("n").cast("bigint"), ess.alias("ess"),
                    (ess < ESS_SHARE * F.col("n")).alias("alert"))


def launch_gate(metrics: DataFrame, min_share_positive: float = 0.5, max_brier: float = 0.15,
                min_ess: float = 500.0) -> DataFrame:
    """Pass only when share profitable, Brier and the smallest ESS all meet the limits;
    a null metric fails. Input: model_version, share_positive, brier, min_ess."""
    ok = ((F.col("share_positive") >= min_share_positive) & (F.col("brier") <= max_brier)
          & (F.col("min_ess") >= min_ess))
    return metrics.select("model_version", "share_positive", "brier", "min_ess",
                          F.coalesce(ok, F.lit(False)).alias("pass"))
