"""Bootstrap intervals of the doubly robust treatment means, and their comparison with
the full-data and holdout estimates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.keyhash import key_hash
from promoscope.functions.labels import TREATMENT_LABELS
from promoscope.operators import causal, models, newton
from promoscope.operators.grouped_fit import bootstrap_logistic, class_scores, replicate_sums
from promoscope.plans.modeling import _features, dr_holdout

N_T = len(TREATMENT_LABELS)
N_BASE = 8


def _dr_sums(outcome: np.ndarray, propensity: np.ndarray, floor: float):
    """Weighted sums of the doubly robust scores under each replicate's two models (a row each)."""
    def sums_of(batch, numbers, weights):
        x, t = newton.design(batch["base"]), batch["t"].to_numpy()
        y, each = batch["conversion"].to_numpy(dtype=float)[:, None], np.arange(len(batch))
        eta = x @ outcome[:, :N_BASE + 1].T
        z = class_scores(x, propensity, N_T)
        z -= z.max(axis=0)
        np.exp(z, out=z)
        own = np.clip(z[t, each] / z.sum(axis=0), floor, 1.0)
        sums = np.empty((len(numbers), N_T + 1))
        for k in range(N_T):
            mu = 1.0 / (1.0 + np.exp(-(eta + outcome[:, N_BASE + 1 + k])))
            hit = t == k
            sums[:, k] = np.sum(weights * mu, axis=0) + np.sum((weights * (y - mu) / own)[hit], axis=0)
        sums[:, N_T] = weights.sum(axis=0)
        return sums
    return sums_of


def fit_models(rows: DataFrame) -> tuple[dict, dict]:
    """The outcome and the propensity model of all rows."""
    n = rows.count()
    return (models.fit_logistic(rows, "outcome", "conversion", models.penalty_for(n)),
            models.fit_multinomial(rows, "base", "t", models.penalty_for(n), N_T))


def bootstrap_dr(rows: DataFrame, replicates: int = 200, seed: int = 42, floor: float = 0.01,
                 fits: tuple[dict, dict] | None = None) -> DataFrame:
    """Doubly robust treatment means on ordinary bootstrap resamples of all customers, as
    (replicate, treatment, mu_dr).

    Each replicate refits the outcome and the propensity model on its resample and takes the
    means over that same resample, so the spread holds the error of both. ``rows`` has
    columns customer_id, base, outcome, t (treatment index) and conversion; ``fits`` are its
    ``fit_models`` if known."""
    outcome, propensity = fits or fit_models(rows)
    drawn = rows.withColumn("row_seed", key_hash(seed, "bootstrap", "customer_id"))
    b = bootstrap_logistic(drawn, "outcome", "conversion", np.append(outcome["intercept"], outcome["coef"]), replicates)
    e = bootstrap_logistic(drawn, "base", "t", np.hstack([propensity["intercepts"][:, None], propensity["coef"]]),
                           replicates, n_classes=N_T)
    sums = replicate_sums(drawn.select("row_seed", "base", "t", "conversion"), range(replicates),
                          _dr_sums(*(np.stack([fits[r] for r in range(replicates)]) for fits in (b, e)), floor))
    means = [(r, label, float(v[k] / v[-1])) for r, v in sums.items() for k, label in enumerate(TREATMENT_LABELS)]
    return rows.sparkSession.createDataFrame(means, "replicate int, treatment string, mu_dr double")


def _intervals(per: DataFrame) -> DataFrame:
    # At most one value per replicate in each treatment group.
    return per.groupBy("treatment").agg(
        F.count(F.lit(1)).alias("replicates"),
        F.percentile("mu_dr", 0.025).alias("mu_dr_p025"), F.percentile("mu_dr", 0.5).alias("mu_dr_p50"),
        F.percentile("mu_dr", 0.975).alias("mu_dr_p975"))


def dr_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles 2.5, 50 and 97.5 of the doubly robust means over 200 resamples of all
    customers, both models refitted on each."""
    return _intervals(bootstrap_dr(_features(spark, data_dir)))


def dr_full(fm: DataFrame, fits: tuple[dict, dict], floor: float = 0.01) -> DataFrame:
    """Doubly robust means with both models fitted and evaluated on all customers."""
    out_fit, prop_fit = fits
    probs = models.softmax("base", prop_fit)
    rows = fm.select("treatment", "conversion", models.outcome_counterfactuals("base", out_fit).alias("mu"),
                     F.element_at(probs, F.col("t") + 1).alias("propensity"))
    return causal.dr_means(rows, floor=floor)


def dr_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-data and holdout doubly robust means beside the bootstrap interval, with the
    lengths of the error bars around the holdout estimate floored at 0."""
    fm = _features(spark, data_dir)
    fits = fit_models(fm)
    full = dr_full(fm, fits).select("treatment", F.col("mu_dr").alias("mu_dr_full"))
    hold = dr_holdout(spark, data_dir).select("treatment", F.col("mu_dr").alias("mu_dr_holdout"))
    boot = _intervals(bootstrap_dr(fm, fits=fits))
    j = full.join(hold, "treatment", "inner").join(boot, "treatment", "left")
    return j.select("treatment", "mu_dr_full", "mu_dr_holdout", "mu_dr_p025", "mu_dr_p50", "mu_dr_p975",
                    F.greatest(F.lit(0.0), F.col("mu_dr_holdout") - F.col("mu_dr_p025")).alias("err_low"),
                    F.greatest(F.lit(0.0), F.col("mu_dr_p975") - F.col("mu_dr_holdout")).alias("err_high"))
