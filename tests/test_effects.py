"""The bootstrap of the doubly robust means: its draws, its refits and its intervals."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from promoscope.functions.labels import TREATMENT_LABELS
from promoscope.operators import grouped_fit, newton
from promoscope.operators.grouped_fit import bootstrap_logistic, poisson_weights
from promoscope.plans import effects


def test_weights_are_poisson_and_belong_to_the_row():
    seeds = np.random.default_rng(1).integers(0, 2 ** 63, 20_000)
    w = poisson_weights(seeds, np.arange(50))
    assert abs(w.mean() - 1) < 0.01 and abs(w.var() - 1) < 0.02
    assert np.max(np.abs(np.corrcoef(w[:, :10].T) - np.eye(10))) < 0.04
    assert np.array_equal(poisson_weights(seeds[::-1], np.array([7, 3])), w[::-1][:, [7, 3]])


def _customers(n: int, seed: int):
    """Made-up customers with known treatment effects: treatment depends on the first feature,
    conversion on the first two and on the treatment. Returns rows and true means."""
    rng = np.random.default_rng(seed)
    x = np.hstack([rng.normal(size=(n, 5)), np.eye(3)[rng.integers(0, 3, n)]])
    pull = np.exp(0.3 * x[:, [0]] * np.linspace(-1, 1, 9))
    t = (rng.random((n, 1)) > np.cumsum(pull / pull.sum(axis=1, keepdims=True), axis=1)[:, :-1]).sum(axis=1)
    p = 1 / (1 + np.exp(-(-1 + 0.5 * x[:, [0]] - 0.3 * x[:, [1]] + np.linspace(-0.5, 0.5, 9))))
    y = rng.random(n) < p[np.arange(n), t]
    rows = [(i, x[i].tolist(), x[i].tolist() + np.eye(9)[t[i]].tolist(), int(t[i]), TREATMENT_LABELS[t[i]], int(y[i]))
            for i in range(n)]
    return rows, p.mean(axis=0)


SCHEMA = "customer_id long, base array<double>, outcome array<double>, t int, treatment string, conversion long"


def test_each_refit_minimises_its_own_weighted_loss(spark):
    rows, _ = _customers(600, 3)
    data = spark.createDataFrame(rows, SCHEMA).withColumn("row_seed", F.xxhash64("customer_id")).repartition(5)
    local = data.select("row_seed", "base", "conversion", "t").toPandas()
    x = np.hstack([np.ones((600, 1)), np.stack(local["base"].to_list())])
    w = poisson_weights(local["row_seed"].to_numpy(), np.arange(4))
    binary = bootstrap_logistic(data, "base", "conversion", np.zeros(9), 4)
    several = bootstrap_logistic(data, "base", "t", np.zeros(81), 4, n_classes=9)
    slopes = np.r_[0.0, np.ones(8)]
    for r in range(4):
        p = 1 / (1 + np.exp(-x @ binary[r]))
        assert np.max(np.abs(x.T @ (w[:, r] * (p - local["conversion"])) + slopes * binary[r])) < 1e-4
        b = several[r].reshape(9, 9)
        e = np.exp(x @ b.T)
        gap = e / e.sum(axis=1, keepdims=True) - np.eye(9)[local["t"]]
        assert np.max(np.abs((gap * w[:, [r]]).T @ x + slopes * b)) < 1e-4


def test_intervals_are_as_wide_as_the_error_and_cover_the_truth(spark):
    """Over 6 made-up samples, 54 intervals: nearly all hold the known mean, and their spread
    agrees with how far the estimates of the samples really lie apart from it."""
    covered, z = 0, []
    for sample in range(6):
        rows, truth = _customers(3000, 10 + sample)
        per = effects.bootstrap_dr(spark.createDataFrame(rows, SCHEMA), replicates=60).toPandas()
        for label, mean in zip(TREATMENT_LABELS, truth):
            v = per[per["treatment"] == label]["mu_dr"]
            assert len(v) == 60
            covered += np.quantile(v, 0.025) <= mean <= np.quantile(v, 0.975)
            z.append((v.mean() - mean) / v.std())
    assert covered >= 46
    assert 0.7 < np.std(z) < 1.4


def _refits_of_many_rows(spark, monkeypatch, label: str, n_classes: int, size: int) -> None:
    """Refits over many made-up customers read gradients only, and end at the minimum."""
    rows, _ = _customers(20_000, 4)
    data = spark.createDataFrame(rows, SCHEMA).withColumn("row_seed", F.xxhash64("customer_id")).repartition(4)
    widths, summed = set(), grouped_fit.replicate_sums

    def counted(*args):
        found = summed(*args)
        widths.update(len(v) for v in found.values())
        return found

    monkeypatch.setattr(grouped_fit, "replicate_sums", counted)
    fits = bootstrap_logistic(data, "base", label, np.zeros(size), 2, n_classes)
    assert widths == {size + 1}
    local = data.select("row_seed", "base", label).toPandas()
    x, y = newton.design(local["base"]), local[label].to_numpy()
    w = poisson_weights(local["row_seed"].to_numpy(), np.arange(2))
    slopes = np.tile(np.r_[0.0, np.ones(8)], max(n_classes, 1))
    for r, beta in fits.items():
        g = newton.newton_sums(x, y, w[:, r], beta, n_classes)[:size] + slopes * beta
        assert np.max(np.abs(g)) < 0.01


def test_refits_of_many_rows_share_one_hessian(spark, monkeypatch):
    _refits_of_many_rows(spark, monkeypatch, "conversion", 0, 9)


def test_refits_of_several_classes_share_one_hessian(spark, monkeypatch):
    _refits_of_many_rows(spark, monkeypatch, "t", 9, 81)


def test_known_fits_are_not_fitted_again(spark, monkeypatch):
    rows = spark.createDataFrame(_customers(600, 5)[0], SCHEMA)
    fits, full = effects.fit_models(rows), []
    monkeypatch.setattr(effects.models, "fit_logistic", lambda *a: full.append(a))
    monkeypatch.setattr(effects.models, "fit_multinomial", lambda *a: full.append(a))
    assert effects.bootstrap_dr(rows, replicates=2, fits=fits).count() == 2 * len(TREATMENT_LABELS)
    assert not full
