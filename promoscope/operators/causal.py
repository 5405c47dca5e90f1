"""Doubly robust treatment means and overlap diagnostics.

The inputs are row-level: the assigned treatment, the outcome, the propensity of the
assigned treatment and ``mu``, an array of the outcome model's predictions under each
of the nine treatments. Every estimate is a sum over rows, so each operator is one
aggregation with partial (map-side) combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.labels import TREATMENT_LABELS, TREATMENTS
from promoscope.operators.scoring import counterfactual_columns, model_terms, model_ids

FLOOR = 0.01


def clipped(e: Column, floor: float = FLOOR) -> Column:
    return F.greatest(F.lit(floor), F.least(F.lit(1.0), e))


def logged_mu(weights: DataFrame, models: list[str] | None = None, version_col: str = "model_version") -> Column:
    """Array of the nine counterfactual predictions of the row's own deployed model,
    from the row's feature columns."""
    models = models or model_ids(weights)
    expr = None
    for m in models:
        arr = F.array(*counterfactual_columns(model_terms(weights, m)))
        cond = F.col(version_col) == F.lit(m)
        expr = F.when(cond, arr) if expr is None else expr.when(cond, arr)
    return expr


def dr_means(rows: DataFrame, mu: str = "mu", treatment: str = "treatment", y: str = "conversion",
             e: str = "propensity", floor: float = FLOOR, by: tuple[str, ...] = ()) -> DataFrame:
    """Per treatment t over all n rows: mu_model = mean mu_t; mu_dr = mean of
    mu_t + 1[T = t] (y - mu_t) / clip(e, floor, 1) with unnormalised weights; support =
    share of rows assigned t. One pass, 27 sums, then an unpivot."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, lbl in enumerate(TREATMENT_LABELS):
        m = F.element_at(F.col(mu), i + 1)
        hit = F.col(treatment) == F.lit(lbl)
        corr = F.when(hit, (F.col(y) - m) / clipped(F.col(e), floor)).otherwise(F.lit(0.0))
        aggs += [F.avg(m).alias(f"mm{i}"), F.avg(m + corr).alias(f"dr{i}"),
                 F.avg(hit.cast("double")).alias(f"sp{i}")]
    row = rows.groupBy(*by).agg(*aggs)
    stack = ", ".join(f"'{lbl}', mm{i}, dr{i}, sp{i}" for i, lbl in enumerate(TREATMENT_LABELS))
    return row.selectExpr(*by, f"stack({len(TREATMENT_LABELS)}, {stack}) as (treatment, mu_model, mu_dr, support)",
                          "n").select(*by, "treatment", F.col("n").cast("bigint"), "mu_model", "mu_dr", "support")


def overlap_diagnostics(rows: DataFrame, treatment: str = "treatment", e: str = "propensity",
                        floor: float = FLOOR, by: tuple[str, ...] = ()) -> DataFrame:
    """Per assigned treatment: n, ESS of clipped inverse-propensity weights, share of rows
    below the floor and the mean raw propensity."""
    r = rows.filter(F.col(e).isNotNull())
    w = F.lit(1.0) / clipped(F.col(e), floor)
    g = r.groupBy(*by, treatment).agg(
        F.count(F.lit(1)).alias("n"), F.sum(w).alias("sw"), F.sum(w * w).alias("sw2"),
        F.avg((F.col(e) < floor).cast("double")).alias("share_below_floor"),
        F.avg(e).alias("mean_propensity"))
    return g.select(*by, treatment, "n",
                    (F.col("sw") * F.col("sw") / F.greatest(F.col("sw2"), F.lit(1e-12))).alias("ess"),
                    "share_below_floor", "mean_propensity")


def propensity_histogram(rows: DataFrame, treatment: str = "treatment", e: str = "propensity",
                         bins: int = 40) -> DataFrame:
    """Equal bins of width 1/bins over [0, 1] per assigned treatment, the last closed;
    every bin of every treatment present is listed."""
    r = rows.filter(F.col(e).isNotNull())
    b = F.least(F.floor(F.col(e) * bins).cast("int") + 1, F.lit(bins))
    counts = r.groupBy(treatment, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = r.select(treatment).distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return grid.join(counts, [treatment, "bin"], "left").select(
        treatment, F.col("bin").cast("int"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def treatment_index(offer: str = "offer", channel: str = "channel") -> Column:
    idx = F.lit(None).cast("int")
    for i, (o, c) in enumerate(TREATMENTS):
        idx = F.when((F.col(offer) == o) & (F.col(channel) == c), F.lit(i)).otherwise(idx)
    return idx
