"""Jobs over the campaign customer file: loading, profiling, features, descriptive
statistics and tests. Each job takes a session and the folder holding the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.operators import describe, features, inference
from promoscope.plans.inputs import clean_customers, contact_events, item_demand, raw_customers
from promoscope.session import fresh_dir
from promoscope.sources import campaign


def load_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the campaign file: writes the clean table and the quarantined rows (with
    their reason) to a new run folder and returns the clean table as written."""
    raw = raw_customers(spark, data_dir)
    out = fresh_dir(spark, "load_campaign")
    campaign.clean_campaign(raw).write.mode("overwrite").parquet(f"{out}/clean")
    campaign.quarantine_campaign(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def assign_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.assign_row_id(clean_customers(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.quality_profile(raw_customers(spark, data_dir))


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign.category_domains(raw_customers(spark, data_dir))


# What reports show for codes and labels; pass another mapping for another language.
REPORT_LABELS = {
    "conversion": {0: "did not buy", 1: "bought"},
    "offer": {"Discount": "price cut", "Buy One Get One": "second item free", "No Offer": "control group"},
    "channel": {"Web": "website", "Phone": "call", "Multichannel": "website and call"},
    "zip_code": {"Urban": "city", "Surburban": "suburb", "Rural": "countryside"},
    "is_referral": {0: "came alone", 1: "was referred"},
    "used_discount": {0: "never used a discount", 1: "used a discount"},
    "used_bogo": {0: "never used a free item", 1: "used a free item"},
}


def decode_labels(spark: SparkSession, data_dir: str, labels: dict[str, dict] = REPORT_LABELS) -> DataFrame:
    """Clean customers with a display column for each code."""
    return features.decode_labels(clean_customers(spark, data_dir), labels)


def joint_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.joint_treatment(clean_customers(spark, data_dir))


def impute(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.impute(clean_customers(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.standardize(features.impute(clean_customers(spark, data_dir)))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_customers(spark, data_dir)
    imputed = features.impute(clean).select("customer_id", "zip_code")
    return features.one_hot(imputed.join(clean.select("customer_id", "offer", "channel"), "customer_id"))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ordinal_encode(raw_customers(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_matrix(clean_customers(spark, data_dir))


def row_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.row_text(clean_customers(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_split(clean_customers(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_folds(clean_customers(spark, data_dir))


def bootstrap_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.bootstrap_resample(clean_customers(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sample_rows(clean_customers(spark, data_dir))


def representative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.representative_rows(clean_customers(spark, data_dir))


def rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.rate_by_dimension(clean_customers(spark, data_dir))


def rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.rate_pivot(clean_customers(spark, data_dir))


def composition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.composition_share(clean_customers(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.histogram(clean_customers(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.density_curve(clean_customers(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.box_stats(clean_customers(spark, data_dir))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.crosstab(clean_customers(spark, data_dir))


def rate_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.rate_by_bin(clean_customers(spark, data_dir), contact_events(spark, data_dir))


def margin_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.margin_bridge(clean_customers(spark, data_dir))


def unit_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.unit_economics(clean_customers(spark, data_dir))


def economics_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_customers(spark, data_dir)
    return describe.economics_by_offer(describe.unit_economics(clean), clean)


def assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.assignment_audit(clean_customers(spark, data_dir))


def daily_item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.daily_item_demand(item_demand(spark, data_dir))


def stockout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.stockout_rate(describe.daily_item_demand(item_demand(spark, data_dir)))


def fatigue_value_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.fatigue_value_panel(clean_customers(spark, data_dir), contact_events(spark, data_dir))


def contact_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.contact_funnel(contact_events(spark, data_dir))


def spend_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe.spend_quantiles_approx(clean_customers(spark, data_dir)).withColumn(
        "p", F.round("p", 2))


def chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.chi2_independence(clean_customers(spark, data_dir))


def fdr_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.fdr_adjust(inference.chi2_independence(clean_customers(spark, data_dir)))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.correlation_matrix(clean_customers(spark, data_dir))


def ols_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.ols_robust(clean_customers(spark, data_dir))


def ols_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.ols_fit_stats(clean_customers(spark, data_dir))


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return inference.residual_diagnostics(clean_customers(spark, data_dir))


# ------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views) for the jobs above.
# ------------------------------------------------------------------------------------------

_CLEAN = "WITH " + campaign.CLEAN_CUSTOMERS_SQL

JOINT_TREATMENT_SQL = _CLEAN + """
SELECT customer_id, offer || ' | ' || channel AS treatment, offer AS offer_part, channel AS channel_part FROM clean
"""

ORDINAL_ENCODE_SQL = """
SELECT customer_id,
       CAST(CASE trim(zip_code) WHEN 'Urban' THEN 0 WHEN 'Surburban' THEN 1 WHEN 'Suburban' THEN 1
            WHEN 'Rural' THEN 2 ELSE 1 END AS BIGINT) AS zip_ordinal
FROM (SELECT DISTINCT ON (customer_id) * FROM campaign_customers)
"""

RATE_BY_DIMENSION_SQL = _CLEAN + """,
long AS (
  SELECT 'zip_code' AS dimension, zip_code AS level, conversion FROM clean
  UNION ALL SELECT 'channel', channel, conversion FROM clean
  UNION ALL SELECT 'offer', offer, conversion FROM clean
  UNION ALL SELECT 'used_discount', CAST(used_discount AS VARCHAR), conversion FROM clean
  UNION ALL SELECT 'used_bogo', CAST(used_bogo AS VARCHAR), conversion FROM clean
  UNION ALL SELECT 'is_referral', CAST(is_referral AS VARCHAR), conversion FROM clean)
SELECT dimension, level, count(*) AS n, avg(conversion) AS rate FROM long
WHERE level IS NOT NULL GROUP BY dimension, level
"""

RATE_PIVOT_SQL = _CLEAN + """
SELECT offer,
  count(*) FILTER (WHERE channel = 'Multichannel') AS n_multichannel,
  count(*) FILTER (WHERE channel = 'Phone') AS n_phone,
  count(*) FILTER (WHERE channel = 'Web') AS n_web,
  avg(conversion) FILTER (WHERE channel = 'Multichannel') AS rate_multichannel,
  avg(conversion) FILTER (WHERE channel = 'Phone') AS rate_phone,
  avg(conversion) FILTER (WHERE channel = 'Web') AS rate_web
FROM clean GROUP BY offer
"""

COMPOSITION_SHARE_SQL = _CLEAN + """,
long AS (
  SELECT 'offer' AS dimension, offer AS level, conversion FROM clean
  UNION ALL SELECT 'channel', channel, conversion FROM clean
  UNION ALL SELECT 'zip_code', zip_code, conversion FROM clean),
g AS (SELECT dimension, level, count(*) AS n, count(*) FILTER (WHERE conversion = 1) AS n_conv
      FROM long WHERE level IS NOT NULL GROUP BY dimension, level)
SELECT dimension, level, n / sum(n) OVER (PARTITION BY dimension) AS share_all,
       CASE WHEN sum(n_conv) OVER (PARTITION BY dimension) = 0 THEN NULL
            ELSE n_conv / sum(n_conv) OVER (PARTITION BY dimension) END AS share_converters
FROM g
"""

CROSSTAB_SQL = _CLEAN + """,
grid AS (SELECT o AS offer, z AS zip_code
         FROM (VALUES ('Buy One Get One'), ('Discount'), ('No Offer')) a(o),
              (VALUES ('Rural'), ('Surburban'), ('Urban')) b(z))
SELECT g.offer, g.zip_code, count(c.customer_id) AS n
FROM grid g LEFT JOIN clean c ON c.offer = g.offer AND c.zip_code = g.zip_code
GROUP BY g.offer, g.zip_code
"""

MARGIN_BRIDGE_SQL = _CLEAN + """,
g AS (SELECT offer, count(*) AS n, avg(conversion) AS cvr, avg(history) AS mean_history FROM clean GROUP BY offer)
SELECT offer, m AS margin, n, cvr, mean_history, mean_history * m AS profit_per_converter
FROM g, (VALUES (0.15::DOUBLE), (0.30::DOUBLE), (0.45::DOUBLE)) t(m)
"""

UNIT_ECONOMICS_SQL = _CLEAN + """,
e AS (
  SELECT customer_id,
         CASE WHEN conversion = 1 THEN history / 12.0 ELSE 0.0 END AS revenue,
         CASE channel WHEN 'Web' THEN 5.0 WHEN 'Phone' THEN 92.0 ELSE 29.0 END + 0.006 * history AS contact_cost,
         CASE offer WHEN 'Discount' THEN 0.25 WHEN 'Buy One Get One' THEN 0.38 ELSE 0.0 END AS share
  FROM clean WHERE history IS NOT NULL)
SELECT customer_id, revenue, 0.68 * revenue AS cogs, revenue - 0.68 * revenue AS gross_pre,
       revenue * share AS promo_cost, contact_cost,
       (revenue - 0.68 * revenue) - revenue * share - contact_cost AS gross_after
FROM e
"""

ECONOMICS_BY_OFFER_SQL = ("WITH u AS (" + UNIT_ECONOMICS_SQL.strip() + """)
SELECT c.offer, count(*) AS n, avg(revenue) AS mean_revenue, avg(cogs) AS mean_cogs, avg(promo_cost) AS mean_promo,
       avg(contact_cost) AS mean_contact, avg(gross_after) AS mean_net, median(gross_after) AS median_net,
       min(gross_after) AS min_net, max(gross_after) AS max_net
FROM u JOIN (""" + _CLEAN + " SELECT customer_id, offer FROM clean) c USING (customer_id) GROUP BY c.offer")

HISTOGRAM_SQL = _CLEAN + """,
v AS (SELECT history FROM clean WHERE history IS NOT NULL),
mm AS (SELECT min(history) AS lo, max(history) AS hi, (max(history) - min(history)) / 50 AS w FROM v),
b AS (SELECT LEAST(CAST(floor((history - lo) / w) AS INTEGER) + 1, 50) AS bin FROM v, mm WHERE w > 0),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT bins.bin, lo + (bins.bin - 1) * w AS lo,
       CASE WHEN bins.bin = 50 THEN hi ELSE lo + bins.bin * w END AS hi,
       (SELECT count(*) FROM b WHERE b.bin = bins.bin) AS n
FROM bins, mm WHERE w > 0
"""

RATE_BY_BIN_SQL = _CLEAN + """,
imp AS (SELECT customer_id, count(DISTINCT event_id) AS impressions FROM contact_events
        WHERE event_type = 'impression' AND customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT c.conversion, coalesce(i.impressions, 0) AS k FROM clean c LEFT JOIN imp i USING (customer_id)),
bins AS (SELECT * FROM (VALUES ('0-1', 0, 1), ('1-2', 1, 2), ('2-3', 2, 3), ('3-5', 3, 5), ('5-100', 5, 100))
         t(bin, lo, hi))
SELECT bins.bin, CAST(bins.lo AS BIGINT) AS lo, CAST(bins.hi AS BIGINT) AS hi,
       count(j.conversion) AS n, avg(j.conversion) AS rate
FROM bins LEFT JOIN j ON j.k > bins.lo AND j.k <= bins.hi
GROUP BY bins.bin, bins.lo, bins.hi
"""

DAILY_ITEM_DEMAND_SQL = """
SELECT item_id, sale_date, CAST(sum(units) AS BIGINT) AS units, count(DISTINCT store_code) AS stores
FROM (SELECT DISTINCT * FROM item_demand) GROUP BY item_id, sale_date
"""

CORRELATION_MATRIX_SQL = _CLEAN + """,
vars AS (SELECT * FROM (VALUES ('recency'), ('history'), ('used_discount'), ('used_bogo'), ('is_referral'),
                               ('conversion')) t(name)),
long AS (
  SELECT customer_id, 'recency' AS name, CAST(recency AS DOUBLE) AS v FROM clean
  UNION ALL SELECT customer_id, 'history', history FROM clean
  UNION ALL SELECT customer_id, 'used_discount', CAST(used_discount AS DOUBLE) FROM clean
  UNION ALL SELECT customer_id, 'used_bogo', CAST(used_bogo AS DOUBLE) FROM clean
  UNION ALL SELECT customer_id, 'is_referral', CAST(is_referral AS DOUBLE) FROM clean
  UNION ALL SELECT customer_id, 'conversion', CAST(conversion AS DOUBLE) FROM clean),
pairs AS (
  SELECT x.name AS a, y.name AS b, corr(x.v, y.v) AS r,
         stddev_pop(x.v) AS sx, stddev_pop(y.v) AS sy
  FROM long x JOIN long y USING (customer_id)
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL GROUP BY x.name, y.name)
SELECT a, b, CASE WHEN sx = 0 OR sy = 0 OR isnan(r) THEN NULL ELSE r END AS r FROM pairs
"""

BOX_STATS_SQL = _CLEAN + """,
v AS (SELECT conversion, history FROM clean WHERE history IS NOT NULL),
q AS (SELECT conversion, count(*) AS n, quantile_cont(history, 0.25) AS q1, quantile_cont(history, 0.5) AS median,
             quantile_cont(history, 0.75) AS q3 FROM v GROUP BY conversion),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.conversion, f.n, f.q1, f.median, f.q3,
       min(v.history) FILTER (WHERE v.history >= f.lo) AS whisker_low,
       max(v.history) FILTER (WHERE v.history <= f.hi) AS whisker_high,
       count(*) FILTER (WHERE v.history < f.lo OR v.history > f.hi) AS n_outliers
FROM f JOIN v USING (conversion)
GROUP BY f.conversion, f.n, f.q1, f.median, f.q3
"""

CONTACT_FUNNEL_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (event_id) event_id, customer_id, event_type, campaign_code, order_value,
    CASE lower(trim(channel)) WHEN 'web' THEN 'Web' WHEN 'phone' THEN 'Phone'
         WHEN 'multichannel' THEN 'Multichannel' WHEN 'multi-channel' THEN 'Multichannel' END AS channel,
    CASE lower(trim(offer)) WHEN 'buy one get one' THEN 'Buy One Get One' WHEN 'bogo' THEN 'Buy One Get One'
         WHEN 'discount' THEN 'Discount' WHEN 'no offer' THEN 'No Offer' END AS offer
  FROM contact_events WHERE customer_id IS NOT NULL),
c AS (
  SELECT campaign_code, offer, channel,
         count(DISTINCT customer_id) FILTER (WHERE event_type = 'impression') AS impressions,
         count(DISTINCT customer_id) FILTER (WHERE event_type = 'open') AS opens,
         count(DISTINCT customer_id) FILTER (WHERE event_type = 'click') AS clicks,
         count(DISTINCT customer_id) FILTER (WHERE event_type = 'purchase') AS purchases,
         sum(order_value) FILTER (WHERE event_type = 'purchase') AS revenue,
         count(*) FILTER (WHERE event_type IN ('impression', 'open', 'click', 'purchase')) AS steps
  FROM ev GROUP BY campaign_code, offer, channel)
SELECT campaign_code, offer, channel, impressions, opens, clicks, purchases,
       CASE WHEN impressions = 0 THEN NULL ELSE opens / impressions END AS open_rate,
       CASE WHEN opens = 0 THEN NULL ELSE clicks / opens END AS click_rate,
       CASE WHEN clicks = 0 THEN NULL ELSE purchases / clicks END AS purchase_rate,
       revenue
FROM c WHERE steps > 0
"""

FATIGUE_VALUE_PANEL_SQL = _CLEAN + """,
base AS (SELECT customer_id, history AS base FROM clean WHERE history IS NOT NULL),
ev AS (
  SELECT DISTINCT customer_id, event_id,
         date_diff('day', DATE '2026-01-05', CAST(event_ts AS DATE)) AS period
  FROM contact_events
  WHERE event_type IN ('impression', 'open', 'click') AND customer_id IS NOT NULL),
daily AS (SELECT customer_id, period, count(*) AS contacts FROM ev WHERE period BETWEEN 0 AND 83 GROUP BY ALL),
grid AS (SELECT b.customer_id, b.base, g.period FROM base b CROSS JOIN range(0, 84) g(period)),
panel AS (
  SELECT grid.period, coalesce(d.contacts, 0) AS contacts,
         grid.base * exp(-0.04 * sum(coalesce(d.contacts, 0)) OVER (
             PARTITION BY grid.customer_id ORDER BY grid.period ROWS UNBOUNDED PRECEDING))
           * (1 + 0.008 * grid.period) AS value
  FROM grid LEFT JOIN daily d ON d.customer_id = grid.customer_id AND d.period = grid.period)
SELECT CAST(period AS INT) AS period, DATE '2026-01-05' + CAST(period AS INT) AS day,
       avg(value) AS mean_value, quantile_cont(value, 0.1) AS p10, quantile_cont(value, 0.9) AS p90,
       avg(contacts) AS mean_contacts
FROM panel GROUP BY period
"""

STOCKOUT_RATE_SQL = """
WITH daily AS (
  SELECT item_id, sale_date, CAST(sum(units) AS BIGINT) AS units
  FROM (SELECT DISTINCT * FROM item_demand) GROUP BY item_id, sale_date),
d AS (SELECT units, avg(units) OVER (PARTITION BY item_id) AS mean FROM daily WHERE units IS NOT NULL),
offers AS (SELECT offer, CAST(uplift AS DOUBLE) AS uplift
           FROM (VALUES ('No Offer', 1.0), ('Discount', 1.22), ('Buy One Get One', 1.35)) t(offer, uplift)),
ratios AS (SELECT CAST(0.85 AS DOUBLE) + i * (CAST(1.45 AS DOUBLE) - CAST(0.85 AS DOUBLE)) / 34 AS ratio
           FROM range(0, 35) r(i))
SELECT offer, ratio,
       avg(CASE WHEN units * uplift > ratio * CAST(1.12 AS DOUBLE) * mean THEN 1.0 ELSE 0.0 END) AS stockout_rate
FROM d CROSS JOIN offers CROSS JOIN ratios
GROUP BY offer, ratio
"""

ASSIGNMENT_AUDIT_SQL = _CLEAN + """,
base AS (SELECT * FROM clean WHERE recency IS NOT NULL AND history IS NOT NULL AND is_referral IS NOT NULL),
m AS (SELECT quantile_cont(history, 0.5) AS med FROM base),
z AS (
  SELECT offer, 0.45::DOUBLE / (1 + exp(-((0.35::DOUBLE * recency / 12.0::DOUBLE
                                           + 0.45::DOUBLE * history / (m.med + 1e-6::DOUBLE)
                                           + 0.2::DOUBLE * is_referral) - 0.55::DOUBLE))) AS p_disc
  FROM base, m),
long AS (
  SELECT offer AS observed_offer, 'Discount' AS rule_offer, p_disc AS p FROM z
  UNION ALL SELECT offer, 'Buy One Get One', 0.35::DOUBLE FROM z
  UNION ALL SELECT offer, 'No Offer', 1.0::DOUBLE - p_disc - 0.35::DOUBLE FROM z)
SELECT observed_offer, rule_offer, count(*) AS n_observed, sum(p) AS expected
FROM long GROUP BY observed_offer, rule_offer
"""

_IMPUTED = _CLEAN + """,
med AS (
  SELECT quantile_cont(CAST(recency AS DOUBLE), 0.5) AS recency, quantile_cont(history, 0.5) AS history,
         quantile_cont(CAST(used_discount AS DOUBLE), 0.5) AS used_discount,
         quantile_cont(CAST(used_bogo AS DOUBLE), 0.5) AS used_bogo,
         quantile_cont(CAST(is_referral AS DOUBLE), 0.5) AS is_referral
  FROM clean),
top_zip AS (
  SELECT zip_code FROM clean WHERE zip_code IS NOT NULL
  GROUP BY zip_code ORDER BY count(*) DESC, zip_code ASC LIMIT 1),
imputed AS (
  SELECT c.customer_id,
         coalesce(CAST(c.recency AS DOUBLE), med.recency) AS recency,
         coalesce(c.history, med.history) AS history,
         coalesce(CAST(c.used_discount AS DOUBLE), med.used_discount) AS used_discount,
         coalesce(CAST(c.used_bogo AS DOUBLE), med.used_bogo) AS used_bogo,
         coalesce(CAST(c.is_referral AS DOUBLE), med.is_referral) AS is_referral,
         coalesce(c.zip_code, (SELECT zip_code FROM top_zip)) AS zip_code
  FROM clean c, med)"""

IMPUTE_SQL = _IMPUTED + """
SELECT * FROM imputed
"""

STANDARDIZE_SQL = _IMPUTED + """,
s AS (
  SELECT avg(recency) AS m1, stddev_pop(recency) AS s1, avg(history) AS m2, stddev_pop(history) AS s2,
         avg(used_discount) AS m3, stddev_pop(used_discount) AS s3, avg(used_bogo) AS m4,
         stddev_pop(used_bogo) AS s4, avg(is_referral) AS m5, stddev_pop(is_referral) AS s5
  FROM imputed)
SELECT customer_id,
       (recency - m1) / CASE WHEN s1 > 0 THEN s1 ELSE 1 END AS recency,
       (history - m2) / CASE WHEN s2 > 0 THEN s2 ELSE 1 END AS history,
       (used_discount - m3) / CASE WHEN s3 > 0 THEN s3 ELSE 1 END AS used_discount,
       (used_bogo - m4) / CASE WHEN s4 > 0 THEN s4 ELSE 1 END AS used_bogo,
       (is_referral - m5) / CASE WHEN s5 > 0 THEN s5 ELSE 1 END AS is_referral
FROM imputed, s
"""

ONE_HOT_SQL = _IMPUTED + """
SELECT i.customer_id,
       CAST(i.zip_code = 'Rural' AS DOUBLE) AS zip_rural,
       CAST(i.zip_code = 'Surburban' AS DOUBLE) AS zip_surburban,
       CAST(i.zip_code = 'Urban' AS DOUBLE) AS zip_urban,
       CAST(c.offer = 'Buy One Get One' AS DOUBLE) AS offer_bogo,
       CAST(c.offer = 'Discount' AS DOUBLE) AS offer_discount,
       CAST(c.offer = 'No Offer' AS DOUBLE) AS offer_none,
       CAST(c.channel = 'Multichannel' AS DOUBLE) AS channel_multichannel,
       CAST(c.channel = 'Phone' AS DOUBLE) AS channel_phone,
       CAST(c.channel = 'Web' AS DOUBLE) AS channel_web
FROM imputed i JOIN clean c ON c.customer_id = i.customer_id
"""
