"""Edge cases: constant and empty columns, missing baselines, empty batches and fits that must converge."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoscope.operators import features, grouped_fit
from promoscope.plans.inputs import clean_customers


def test_joint_treatment_without_an_offer_is_null(spark):
    rows = spark.createDataFrame([(1, "Discount", "Web"), (2, None, "Phone")], "customer_id long, offer string, channel string")
    found = sorted(tuple(r) for r in features.joint_treatment(rows).collect())
    assert found == [(1, "Discount | Web", "Discount", "Web"), (2, None, None, None)]


def test_feature_matrix_with_an_empty_covariate(spark, small_dir):
    clean = clean_customers(spark, small_dir)
    rows = features.feature_matrix(clean.withColumn("recency", F.lit(None).cast("bigint")))
    assert rows.where("exists(full, x -> x is null)").count() == 0 and rows.count() == clean.count()


def test_every_refit_converges_from_a_far_start(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 2))
    y = (rng.random(300) < 1 / (1 + np.exp(-(0.4 + x @ [1.5, -2.0])))).astype(int)
    data = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))],
                                 "row_seed long, x array<double>, y int")
    near = grouped_fit.bootstrap_logistic(data, "x", "y", [0.0, 0.0, 0.0], 2)
    far = grouped_fit.bootstrap_logistic(data, "x", "y", [4.0, -9.0, 9.0], 2)
    assert all(np.allclose(near[r], far[r], atol=1e-5) for r in (0, 1))
