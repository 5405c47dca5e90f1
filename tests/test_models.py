"""Fitted models against exact NumPy minimisers of the same objectives, and properties of
the model-based jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoscope.operators import models, newton
from promoscope.plans import modeling
from promoscope.plans.modeling import _features


def _newton_logistic(x, y, lam):
    """argmin mean log loss + lam/2 ||w||^2 (intercept free) by Newton's method."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    b = np.zeros(d + 1)
    pen = np.full(d + 1, lam)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xa @ b))
        g = xa.T @ (p - y) / n + pen * b
        h = (xa * (p * (1 - p))[:, None]).T @ xa / n + np.diag(pen)
        step = np.linalg.solve(h, g)
        b -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


def test_outcome_model_matches_exact_minimiser(spark, small_dir):
    fm = _features(spark, small_dir).select("outcome", "conversion").collect()
    x = np.array([r["outcome"] for r in fm])
    y = np.array([r["conversion"] for r in fm], dtype=float)
    want = _newton_logistic(x, y, 1.0 / len(y))
    got = [r["coef"] for r in modeling.outcome_model(spark, small_dir).collect()]
    assert np.max(np.abs(np.array(got) - want)) < 1e-4


def test_base_scores_match_exact_minimiser(spark, small_dir):
    fm = _features(spark, small_dir).select("customer_id", "base", "conversion").collect()
    x = np.array([r["base"] for r in fm])
    y = np.array([r["conversion"] for r in fm], dtype=float)
    b = _newton_logistic(x, y, 0.01)
    want = dict(zip([r["customer_id"] for r in fm], 1 / (1 + np.exp(-(b[0] + x @ b[1:])))))
    got = {r["customer_id"]: r["score"] for r in modeling.base_scores(spark, small_dir).collect()}
    assert max(abs(got[k] - want[k]) for k in want) < 1e-4


def test_propensities_sum_to_one(spark, small_dir):
    p = modeling.propensity_scores(spark, small_dir)
    sums = p.groupBy("customer_id").agg(F.sum("propensity").alias("s"), F.count(F.lit(1)).alias("k"))
    assert sums.filter((F.abs(F.col("s") - 1) > 1e-9) | (F.col("k") != 9)).count() == 0


def test_kmeans_labels_are_nearest_centres(spark, small_dir):
    seg = modeling.kmeans_segments(spark, small_dir)
    fm = _features(spark, small_dir).select("customer_id", "full").join(seg, "customer_id").collect()
    x = np.array([r["full"] for r in fm])
    lab = np.array([r["segment"] for r in fm])
    assert set(lab) == {0, 1, 2, 3}
    centres = np.array([x[lab == k].mean(axis=0) for k in range(4)])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == lab).mean() > 0.99


def test_pca_ratios_and_signs(spark, small_dir):
    rows = modeling.pca_project(spark, small_dir).collect()
    r = rows[0]
    assert 1 >= r["ratio1"] >= r["ratio2"] >= r["ratio3"] > 0
    fm = _features(spark, small_dir).select("full").collect()
    x = np.array([q["full"] for q in fm])
    vals = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert r["ratio1"] == pytest.approx(vals[0] / vals.sum(), rel=1e-6)


def test_saved_pipeline_round_trip(spark, small_dir):
    from promoscope.operators import models
    from promoscope.plans.modeling import _with_split
    from promoscope.session import fresh_dir

    d = _with_split(spark, small_dir)
    train = d.filter(F.col("split") == "train").withColumn("conversion", F.col("conversion").cast("double"))
    rows = train.select("full", "conversion").collect()
    x = np.array([r["full"] for r in rows])
    y = np.array([r["conversion"] for r in rows])
    lam = models.penalty_for(len(rows))
    fitted = models.deployable_pipeline("full", x.shape[1], "conversion", lam).fit(train)
    loaded = models.save_and_reload(fitted, f"{fresh_dir(spark, 'test-models')}/response")
    before = {r["customer_id"]: (r["score"], r["segment"])
              for r in models.pipeline_scores(fitted, d, ["customer_id"]).collect()}
    after = {r["customer_id"]: (r["score"], r["segment"])
             for r in models.pipeline_scores(loaded, d, ["customer_id"]).collect()}
    assert before == after and len(after) == d.count()
    assert {s for _, s in after.values()} == {0, 1, 2, 3}
    b = _newton_logistic(x, y, lam)
    full = d.select("customer_id", "full").collect()
    for r in full:
        want = 1 / (1 + np.exp(-(b[0] + np.dot(r["full"], b[1:]))))
        assert abs(after[r["customer_id"]][0] - want) < 1e-4
    job = modeling.score_saved_model(spark, small_dir)
    assert job.count() == len(full) and job.filter(F.col("score").isNull()).count() == 0


def test_class_probabilities_compile_and_add_up(spark):
    rng = np.random.default_rng(5)
    fit = {"intercepts": rng.normal(size=9), "coef": rng.normal(size=(9, 8))}
    x = rng.normal(size=(20, 8))
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "base array<double>").repartition(2)
    fallback = spark.conf.get("spark.sql.codegen.fallback")
    spark.conf.set("spark.sql.codegen.fallback", "false")  # an expression too long to compile is an error
    try:
        got = rows.select("base", models.softmax("base", fit).alias("p")).where(F.col("p")[0] >= 0).collect()
    finally:
        spark.conf.set("spark.sql.codegen.fallback", fallback)
    eta = np.array([r["base"] for r in got]) @ fit["coef"].T + fit["intercepts"]
    want = np.exp(eta) / np.exp(eta).sum(axis=1, keepdims=True)
    assert np.allclose([r["p"] for r in got], want)


def test_newton_fit_reaches_the_minimum_in_few_passes(spark, monkeypatch):
    """Made-up customers of nine classes: the gradient of the penalised loss ends at 0."""
    rng = np.random.default_rng(6)
    x, t = rng.normal(size=(900, 8)), rng.integers(0, 9, 900)
    rows = spark.createDataFrame([(a.tolist(), int(b)) for a, b in zip(x, t)], "base array<double>, t int")
    passes, sums = [], newton.sums
    monkeypatch.setattr(newton, "sums", lambda *a: passes.append(1) or sums(*a))
    fit = models.fit_multinomial(rows, "base", "t", 0.01, 9)
    e = np.exp(x @ fit["coef"].T + fit["intercepts"])
    gap = (e / e.sum(axis=1, keepdims=True) - np.eye(9)[t]) / 900
    assert np.abs(gap.sum(axis=0)).max() < 1e-7 and np.abs(gap.T @ x + 0.01 * fit["coef"]).max() < 1e-7
    assert len(passes) <= 10


def test_boosted_trees_learn_from_weighted_bins(spark, monkeypatch):
    rows = spark.range(4000).selectExpr(
        "id", "array(cast(id as double), cast(id % 2 as double), 1.0D) as x",
        "cast(id >= 2000 as int) as y", "id % 10 = 0 as held")
    seen = {}
    fit = models.GBTClassifier.fit

    def recorded(self, data, *args):
        seen.update(data.agg(F.count(F.lit(1)).alias("rows"), F.sum("_weight").alias("weight")).first().asDict())
        return fit(self, data, *args)

    monkeypatch.setattr(models.GBTClassifier, "fit", recorded)
    trees = models.fit_gbt(rows, "x", "y", "held", max_iter=3, max_bins=16)
    assert seen["weight"] == 4000 and seen["rows"] <= 16 * 2 * 2 * 2
    scores = {r["id"]: r["score"] for r in models.gbt_scores(trees, rows, "x", ["id"]).collect()}
    assert len(scores) == 4000 and max(scores[i] for i in range(1700)) < 0.5 < min(scores[i] for i in range(2300, 4000))
