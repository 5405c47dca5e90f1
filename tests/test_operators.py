"""Known answers and brute-force checks of single operators on small rows built here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from promoscope.operators import causal, describe
from promoscope.operators.ordered import exact_quantiles, narrowed_quantiles, ordered_positions
from promoscope.functions.labels import TREATMENT_LABELS


def test_dr_means_and_overlap_small_case(spark):
    t = TREATMENT_LABELS[0]
    other = TREATMENT_LABELS[1]
    mu = [0.6, 0.01, 0.5, 0.3]
    rows = [(t if a else other, y, [m] * 9, e) for a, y, m, e in
            zip([1, 1, 0, 0], [1, 0, 1, 0], mu, [0.5, 0.005, 0.25, 0.5])]
    df = spark.createDataFrame(rows, "treatment string, conversion long, mu array<double>, propensity double")
    r = causal.dr_means(df).filter(F.col("treatment") == t).first()
    assert r["mu_dr"] == pytest.approx(0.3025)
    assert r["mu_model"] == pytest.approx(0.3525)
    ov = causal.overlap_diagnostics(df).filter(F.col("treatment") == t).first()
    assert ov["ess"] == pytest.approx(1.039984, abs=1e-6)


def _sequential_walk(rows, max_contacts, budget):
    chosen, n, spent = [], 0, 0.0
    for cid, profit, h in sorted(rows, key=lambda r: (-r[1], r[0])):
        if n + 1 <= max_contacts and spent + h <= budget + 1e-9:
            chosen.append(cid)
            n += 1
            spent += h
    return sorted(chosen)


def test_rate_bins_are_right_closed(spark):
    clean = spark.createDataFrame([(i, 1) for i in range(5)], "customer_id long, conversion long")
    imp = [0, 1, 5, 6, 101]
    events = spark.createDataFrame([(c * 1000 + k, c, "impression") for c, n in enumerate(imp) for k in range(n)],
                                   "event_id long, customer_id long, event_type string")
    got = {r["bin"]: r["n"] for r in describe.rate_by_bin(clean, events).collect()}
    assert got == {"0-1": 1, "1-2": 0, "2-3": 0, "3-5": 1, "5-100": 1}


def test_ordered_positions_are_dense_and_match_sort(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b"]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    pos = ordered_positions(df, ["g"], [F.col("v").desc(), F.col("id").asc()], sum_cols=["v"])
    got = {(r["g"], r["_pos"]): (r["id"], r["_cum_v"]) for r in pos.collect()}
    for g in ("a", "b"):
        ordered = sorted([r for r in rows if r[1] == g], key=lambda r: (-r[2], r[0]))
        run = 0
        for k, r in enumerate(ordered):
            run += r[2]
            assert got[(g, k)] == (r[0], run)


def test_exact_quantiles_interpolate(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 10.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    q = {r["p"]: r["value"] for r in exact_quantiles(df, [], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert q[0.5] == 3.0 and q[0.0] == 1.0 and q[1.0] == 10.0
    assert q[0.25] == pytest.approx(2.0)
    assert q[0.9] == pytest.approx(4.0 + 0.6 * 6.0)


def test_histogram_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "history double")
    h = describe.histogram(df, bins=5).orderBy("bin").collect()
    assert [r["n"] for r in h] == [2, 0, 0, 0, 1]
    assert h[-1]["hi"] == 10.0
    assert math.isclose(h[1]["lo"], 2.0)


def test_broadcast_only_within_bound(spark):
    from promoscope.operators.broadcasting import bounded_broadcast
    small = spark.createDataFrame([(i, i * 2) for i in range(5)], "g int, v int")
    big = spark.range(1000).select((F.col("id") % 5).cast("int").alias("g"))

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()
    assert hinted(bounded_broadcast(small, max_rows=5))
    assert not hinted(bounded_broadcast(small, max_rows=4))
    for side in (bounded_broadcast(small, max_rows=5), bounded_broadcast(small, max_rows=4)):
        assert big.join(side, "g").count() == 1000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stratified_split_counts_follow_largest_remainder(spark, folder):
    from conftest import data_root
    from promoscope.plans import campaign

    data_dir = f"{data_root()}/{folder}"
    clean = campaign.load_campaign(spark, data_dir).select("customer_id", "conversion").collect()
    split = {r["customer_id"]: r["split"] for r in campaign.stratified_split(spark, data_dir).collect()}
    assert set(split) == {r["customer_id"] for r in clean}
    n = len(clean)
    t = math.ceil(0.25 * n)
    by_class = {}
    for r in clean:
        by_class.setdefault(r["conversion"], []).append(r["customer_id"])
    shares = {c: t * len(ids) / n for c, ids in by_class.items()}
    want = {c: math.floor(v) for c, v in shares.items()}
    left = t - sum(want.values())
    for c in sorted(shares, key=lambda c: (-(shares[c] - math.floor(shares[c])), c))[:left]:
        want[c] += 1
    got = {c: sum(split[i] == "test" for i in ids) for c, ids in by_class.items()}
    assert got == want
    again = {r["customer_id"]: r["split"] for r in campaign.stratified_split(spark, data_dir).collect()}
    assert again == split


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decoded_labels_map_one_to_one(spark, folder):
    from conftest import data_root
    from promoscope.plans import campaign

    rows = campaign.decode_labels(spark, f"{data_root()}/{folder}").collect()
    assert rows and len(rows) == campaign.load_campaign(spark, f"{data_root()}/{folder}").count()
    for code, label in (("offer", "offer_label"), ("channel", "channel_label"), ("conversion", "conversion_label"),
                        ("is_referral", "is_referral_label")):
        pairs = {(r[code], r[label]) for r in rows if r[code] is not None}
        assert all(lab is not None for _, lab in pairs)
        assert len({c for c, _ in pairs}) == len(pairs) == len({lab for _, lab in pairs})


def test_bootstrap_weights_sum_to_class_draws(spark, small_dir):
    from promoscope.operators import features
    from promoscope.plans import campaign

    clean = campaign.load_campaign(spark, small_dir)
    cls = {r["customer_id"]: r["conversion"] for r in clean.select("customer_id", "conversion").collect()}
    neg, posn = sum(1 for v in cls.values() if v == 0), sum(1 for v in cls.values() if v == 1)
    n = min(15000, neg + posn)
    n0 = min(neg, n // 2)
    n1 = min(posn, n - n0)
    rows = features.bootstrap_resample(clean, replicates=12).collect()
    assert {r["replicate"] for r in rows} == set(range(12))
    assert all(r["weight"] >= 1 for r in rows)
    assert len({(r["replicate"], r["customer_id"]) for r in rows}) == len(rows)
    for rep in range(12):
        w = [r for r in rows if r["replicate"] == rep]
        assert sum(r["weight"] for r in w if cls[r["customer_id"]] == 0) == n0
        assert sum(r["weight"] for r in w if cls[r["customer_id"]] == 1) == n1


def test_folds_are_balanced_within_class(spark, small_dir):
    from promoscope.plans import campaign

    clean = {r["customer_id"]: r["conversion"]
             for r in campaign.load_campaign(spark, small_dir).select("customer_id", "conversion").collect()}
    folds = {r["customer_id"]: r["fold"] for r in campaign.stratified_folds(spark, small_dir).collect()}
    assert set(folds) == set(clean) and set(folds.values()) <= set(range(5))
    for c in (0, 1):
        sizes = [sum(1 for cid, f in folds.items() if f == k and clean[cid] == c) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_narrowed_quantiles_are_exact(spark):
    rng = np.random.default_rng(8)  # made-up values: negative, tied, far apart
    values = {"a": np.r_[rng.normal(size=500) * 100, np.full(300, 7.5)], "b": np.array([-3.0, 1e6]), "c": np.array([2.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None)], "g string, v double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = {(r["g"], r["p"]): r["value"] for r in narrowed_quantiles(rows, ["g"], "v", probs).collect()}
    assert len(got) == 15
    for (g, p), value in got.items():
        assert value == pytest.approx(np.quantile(values[g], p), rel=1e-12)


def test_contact_funnel_counts_copies_once_without_sorting(spark):
    events = spark.createDataFrame(
        [(1, 7, "impression", "web", "discount", None), (2, 7, "impression", "web", "discount", None),
         (3, 7, "purchase", "web", "discount", 10.0), (3, 7, "purchase", "web", "discount", 10.0), (4, 7, "purchase", "web", "discount", 10.0),
         (5, 8, "impression", "web", "discount", 99.0), (6, 8, "purchase", "web", "discount", None), (7, None, "purchase", "web", "discount", 5.0),
         (8, 8, "bounce", "phone", None, None), (9, 8, "click", None, None, 3.0)],
        "event_id long, customer_id long, event_type string, channel string, offer string, order_value double").selectExpr(
        "*", "'c' as campaign_code", "'u' as landing_url", "timestamp'2026-01-05' as event_ts", "timestamp'2026-01-05' as received_ts")
    funnel = describe.contact_funnel(events)
    got = {r["channel"]: (r["impressions"], r["opens"], r["clicks"], r["purchases"], r["revenue"]) for r in funnel.collect()}
    assert got == {"Web": (2, 0, 0, 2, 20.0), None: (0, 0, 1, 0, None)}
    # A sort would hold a task's events whole.
    assert "Sort" not in funnel._jdf.queryExecution().executedPlan().toString()
