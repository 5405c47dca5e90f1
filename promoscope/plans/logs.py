"""Jobs over the score log and the contact event log: streaming ingests, model evaluation
of the logged scores, effect estimates from logged propensities, and weekly monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.operators import causal, evaluation, monitoring, policy, scoring
from promoscope.plans.inputs import clean_customers, cost_table, score_log, weights_table
from promoscope.session import checkpoint, fresh_dir
from promoscope.sources.logs import parse_score_log
from promoscope.streaming import jobs


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed scorings (the same projection the streaming ingest applies per batch)."""
    return parse_score_log(score_log(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(spark, data_dir).filter(F.col("score").isNotNull() & F.col("conversion").isNotNull())


def score_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the score log into a parsed table (malformed payloads quarantined) and
    returns the table once every row has arrived."""
    out = fresh_dir(spark, "score_log_ingest")
    table = jobs.ingest_score_log(jobs.score_log_stream(spark, data_dir), out)
    return jobs.read_scores(spark, table)


def contact_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "contact_event_ingest")
    table = jobs.ingest_contact_events(jobs.contact_event_stream(spark, data_dir), out)
    return jobs.read_events(spark, table)


def engagement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "engagement_upsert")
    root = jobs.upsert_engagement(jobs.contact_event_stream(spark, data_dir), out)
    return jobs.read_profiles(spark, root)


def daily_engagement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "daily_engagement")
    path = jobs.daily_engagement(jobs.contact_event_stream(spark, data_dir), out)
    return spark.read.parquet(path).select("day", "event_type", "channel", "events", "customers", "revenue")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_labelled(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_labelled(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.average_precision(_labelled(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(_labelled(spark, data_dir))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.brier_score(_labelled(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.calibration_bins(_labelled(spark, data_dir))


def topk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.topk_rate(evaluation.ranked_scores(_labelled(spark, data_dir)))


def topk_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.topk_precision_recall(evaluation.ranked_scores(_labelled(spark, data_dir)))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.model_leaderboard(checkpoint(_labelled(spark, data_dir)))


def _dr_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = ["recency", "history", "zip_code", "is_referral", "used_discount", "used_bogo"]
    rows = _scored(spark, data_dir).dropna(subset=["conversion", "propensity", *feats])
    return rows.withColumn("mu", causal.logged_mu(weights_table(spark, data_dir)))


def dr_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.dr_means(_dr_rows(spark, data_dir))


def overlap_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.overlap_diagnostics(_scored(spark, data_dir))


def propensity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return causal.propensity_histogram(_scored(spark, data_dir))


def calibration_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the score log into weekly calibration sums, then compares each week with
    the model's baseline weeks."""
    out = fresh_dir(spark, "calibration_monitor")
    path = jobs.stream_calibration_sums(jobs.score_log_stream(spark, data_dir), out)
    return monitoring.calibration_monitor(spark.read.parquet(path))


def overlap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "overlap_monitor")
    path = jobs.stream_overlap_sums(jobs.score_log_stream(spark, data_dir), out)
    return monitoring.overlap_monitor(spark.read.parquet(path))


def _ingested_with_week(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "monitor_ingest")
    table = jobs.ingest_score_log(jobs.score_log_stream(spark, data_dir), out)
    return jobs.read_scores(spark, table).withColumn("week", monitoring.week_of("scored_ts"))


def ranking_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.ranking_monitor(_ingested_with_week(spark, data_dir))


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.psi_drift(_ingested_with_week(spark, data_dir))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.ks_drift(_ingested_with_week(spark, data_dir))


def launch_gate(spark: SparkSession, data_dir: str, min_share_positive: float = 0.5,
                max_brier: float = 0.15, min_ess: float = 500.0) -> DataFrame:
    """Per deployed model: share profitable under default mid_cost with the model's
    counterfactual scores, logged Brier score, and the smallest logged ESS."""
    clean = clean_customers(spark, data_dir)
    weights = weights_table(spark, data_dir)
    scen = policy.load_scenarios(cost_table(spark, data_dir), "default", "mid_cost")
    models = scoring.model_ids(weights)
    shares = []
    for m in models:
        best = policy.best_treatment(scoring.counterfactual_wide(clean, weights, m), scen)
        shares.append(best.agg(F.avg((F.col("expected_profit") > 0).cast("double")).alias("share_positive"))
                          .withColumn("model_version", F.lit(m)))
    share = shares[0]
    for s in shares[1:]:
        share = share.unionByName(s)
    scored = _scored(spark, data_dir)
    brier = evaluation.brier_score(scored.filter(F.col("score").isNotNull() & F.col("conversion").isNotNull()))
    ess = causal.overlap_diagnostics(scored, by=("model_version",)).groupBy("model_version").agg(
        F.min("ess").alias("min_ess"))
    metrics = share.join(brier.select("model_version", "brier"), "model_version", "full_outer") \
                   .join(ess, "model_version", "full_outer")
    return monitoring.launch_gate(metrics, min_share_positive, max_brier, min_ess)


# ------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views) for the jobs above.
# ------------------------------------------------------------------------------------------

_LABELLED = """
WITH s AS (
  SELECT score_id, model_version, score, conversion FROM score_log
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND score IS NOT NULL AND conversion IS NOT NULL)
"""

BRIER_SCORE_SQL = _LABELLED + """
SELECT model_version, count(*) AS n, avg((score - conversion) * (score - conversion)) AS brier
FROM s GROUP BY model_version
"""

ROC_AUC_SQL = _LABELLED + """,
g AS (SELECT model_version, score, sum(conversion) AS pos, sum(1 - conversion) AS neg
      FROM s GROUP BY model_version, score),
r AS (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY score
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below,
             sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
      FROM g)
SELECT model_version, CAST(max(P) + max(N) AS BIGINT) AS n, CAST(max(P) AS BIGINT) AS n_pos,
       CASE WHEN max(P) > 0 AND max(N) > 0
            THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) / (max(P) * max(N)) END AS auc
FROM r GROUP BY model_version
"""

AVERAGE_PRECISION_SQL = _LABELLED + """,
g AS (SELECT model_version, score, sum(conversion) AS pos, sum(1 - conversion) AS neg
      FROM s GROUP BY model_version, score),
r AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn, sum(pos) OVER (PARTITION BY model_version) AS P
      FROM g WINDOW w AS (PARTITION BY model_version ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_version, CASE WHEN max(P) > 0 THEN sum(pos * cp / (cp + cn)) / max(P) END AS ap
FROM r GROUP BY model_version
"""

TOPK_RATE_SQL = _LABELLED + """,
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY score DESC, score_id) AS rk,
             count(*) OVER (PARTITION BY model_version) AS n FROM s),
k AS (SELECT * FROM (VALUES (5, 0.05), (10, 0.10), (20, 0.20), (30, 0.30)) t(k_pct, k))
SELECT model_version, CAST(k_pct AS INTEGER) AS k_pct,
       CAST(greatest(1, round_even(n * k, 0)) AS BIGINT) AS m,
       avg(conversion) FILTER (WHERE rk <= greatest(1, round_even(n * k, 0))) AS rate
FROM r, k GROUP BY model_version, k_pct, k, n
"""

OVERLAP_DIAGNOSTICS_SQL = """
WITH s AS (
  SELECT offer || ' | ' || channel AS treatment, propensity,
         1.0 / greatest(0.01, least(1.0, propensity)) AS w
  FROM score_log WHERE json_valid(payload) AND json_type(payload) = 'OBJECT' AND propensity IS NOT NULL)
SELECT treatment, count(*) AS n, sum(w) * sum(w) / greatest(sum(w * w), 1e-12) AS ess,
       avg(CASE WHEN propensity < 0.01 THEN 1.0 ELSE 0.0 END) AS share_below_floor,
       avg(propensity) AS mean_propensity
FROM s GROUP BY treatment
"""

DR_MEANS_SQL = """
WITH s AS (
  SELECT score_id, model_version, offer, channel, offer || ' | ' || channel AS treatment, conversion, propensity,
         TRY_CAST(json_extract(payload, '$.recency') AS BIGINT) AS recency,
         TRY_CAST(json_extract(payload, '$.history') AS DOUBLE) AS history,
         json_extract_string(payload, '$.zip_code') AS zip_code,
         TRY_CAST(json_extract(payload, '$.is_referral') AS BIGINT) AS is_referral,
         TRY_CAST(json_extract(payload, '$.used_discount') AS BIGINT) AS used_discount,
         TRY_CAST(json_extract(payload, '$.used_bogo') AS BIGINT) AS used_bogo
  FROM score_log WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
r AS (SELECT * FROM s WHERE conversion IS NOT NULL AND propensity IS NOT NULL AND recency IS NOT NULL
        AND history IS NOT NULL AND zip_code IS NOT NULL AND is_referral IS NOT NULL
        AND used_discount IS NOT NULL AND used_bogo IS NOT NULL),
arms AS (SELECT * FROM (VALUES
  ('Buy One Get One', 'Multichannel'), ('Buy One Get One', 'Phone'), ('Buy One Get One', 'Web'),
  ('Discount', 'Multichannel'), ('Discount', 'Phone'), ('Discount', 'Web'),
  ('No Offer', 'Multichannel'), ('No Offer', 'Phone'), ('No Offer', 'Web')) t(arm_offer, arm_channel)),
w AS (SELECT DISTINCT model_id, term, weight FROM model_weights),
factors AS (
  SELECT r.*, a.arm_offer, a.arm_channel, w.term, w.weight, unnest(string_split(w.term, '*')) AS f
  FROM r, arms a, w WHERE w.model_id = r.model_version),
fv AS (
  SELECT *, CASE
      WHEN f = 'intercept' THEN 1.0
      WHEN f LIKE '%=%' THEN CASE split_part(f, '=', 1)
          WHEN 'offer' THEN CAST(arm_offer = split_part(f, '=', 2) AS DOUBLE)
          WHEN 'channel' THEN CAST(arm_channel = split_part(f, '=', 2) AS DOUBLE)
          WHEN 'zip_code' THEN CAST(zip_code = split_part(f, '=', 2) AS DOUBLE) END
      WHEN f = 'recency' THEN CAST(recency AS DOUBLE) WHEN f = 'history' THEN history
      WHEN f = 'used_discount' THEN CAST(used_discount AS DOUBLE) WHEN f = 'used_bogo' THEN CAST(used_bogo AS DOUBLE)
      WHEN f = 'is_referral' THEN CAST(is_referral AS DOUBLE) END AS v
  FROM factors),
tv AS (SELECT score_id, arm_offer, arm_channel, term, any_value(weight) AS weight, product(v) AS v
       FROM fv GROUP BY score_id, arm_offer, arm_channel, term),
mu AS (SELECT score_id, arm_offer || ' | ' || arm_channel AS t, 1.0 / (1.0 + exp(-sum(weight * v))) AS m
       FROM tv GROUP BY score_id, arm_offer, arm_channel)
SELECT mu.t AS treatment, count(*) AS n, avg(mu.m) AS mu_model,
       avg(mu.m + CASE WHEN r.treatment = mu.t
                       THEN (r.conversion - mu.m) / greatest(0.01, least(1.0, r.propensity)) ELSE 0 END) AS mu_dr,
       avg(CASE WHEN r.treatment = mu.t THEN 1.0 ELSE 0.0 END) AS support
FROM mu JOIN r USING (score_id) GROUP BY mu.t
"""
