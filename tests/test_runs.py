"""Runs that fit their own models: results against exact minimisers, and what they may read."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from promoscope.operators import scoring
from promoscope.plans import modeling, runs
from promoscope.plans.inputs import clean_customers
from test_models import _newton_logistic


@pytest.fixture(scope="module")
def campaign_dir(small_dir, tmp_path_factory):
    """A folder with the campaign file and the cost rates alone: no deployed model to fall back on."""
    folder = tmp_path_factory.mktemp("campaign")
    for name in ("campaign_customers", "cost_scenarios"):
        os.symlink(f"{small_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_stored_terms_score_like_the_fitted_model(spark, campaign_dir):
    model = modeling.fit_response_model(clean_customers(spark, campaign_dir))
    complete = model.scores.dropna()
    each = F.array(*scoring.counterfactual_columns(model.terms))
    gap = F.array_max(F.transform(F.arrays_zip(each.alias("a"), F.col("p").alias("b")), lambda x: F.abs(x["a"] - x["b"])))
    assert complete.count() > 500
    assert complete.agg(F.max(gap)).first()[0] < 1e-9


def test_uplifts_match_one_exact_model_per_offer(spark, campaign_dir):
    fm = modeling._features(spark, campaign_dir).select("customer_id", "base", "offer", "conversion").collect()
    x = np.array([r["base"] for r in fm])
    want = {}
    for column, offer in (("p_none", "No Offer"), ("p_discount", "Discount"), ("p_bogo", "Buy One Get One")):
        own = np.array([r["offer"] == offer for r in fm])
        b = _newton_logistic(x[own], np.array([r["conversion"] for r in fm], float)[own], 1.0 / own.sum())
        want[column] = dict(zip([r["customer_id"] for r in fm], 1 / (1 + np.exp(-(b[0] + x @ b[1:])))))
    got = modeling.uplift_scores(spark, campaign_dir).collect()
    assert len(got) == len(fm)
    for r in got:
        assert all(abs(r[c] - want[c][r["customer_id"]]) < 1e-4 for c in want)
        assert r["uplift_bogo"] == r["p_bogo"] - r["p_none"]


def test_an_offer_nobody_took_has_no_uplift(spark, campaign_dir, tmp_path):
    raw = spark.read.parquet(f"{campaign_dir}/campaign_customers.parquet")
    bogo = F.lower(F.trim("offer")).isin("bogo", "buy one get one")
    raw.withColumn("conversion", F.when(bogo, F.lit(0)).otherwise(F.col("conversion")).cast("long")) \
       .write.parquet(f"{tmp_path}/campaign_customers.parquet")
    scores = modeling.uplift_scores(spark, str(tmp_path))
    assert scores.filter("p_bogo is not null or uplift_bogo is not null or uplift_discount is null").count() == 0


@pytest.mark.parametrize("job, tables", [
    (runs.pilot_design_run, {"scores", "arms", "cohort_profile", "cohort_offer_rates", "decile_rate_gap",
                             "cohort_sample_size"}),
])
def test_runs_list_what_they_wrote(spark, campaign_dir, job, tables):
    rows = job(spark, campaign_dir).collect()
    assert {r["table_name"] for r in rows} == tables
    assert all(r["rows_written"] == r["rows_read"] for r in rows)


def test_enrolment_takes_the_top_tenth(spark, campaign_dir):
    scores = sorted((r["score"] for r in modeling.base_scores(spark, campaign_dir).collect()), reverse=True)
    cut = scores[-(-len(scores) // 10) - 1]
    got = runs.pilot_enrolment(spark, campaign_dir)
    assert got.columns == ["customer_id", "score", "top5", "arm"]
    assert abs(got.count() - sum(s >= cut for s in scores)) <= 1


def test_analysis_prepares_features_once(spark, campaign_dir, monkeypatch):
    made, prepare = [], runs.model_jobs._features
    monkeypatch.setattr(runs.model_jobs, "_features", lambda *where: made.append(where) or prepare(*where))
    monkeypatch.setattr(runs, "_write_tables", lambda spark, out, tables: [(name, "parquet", out, 0, 0) for name in tables])
    assert runs.campaign_analysis_run(spark, campaign_dir).count() == 23
    assert len(made) == 1
