"""The score log and the contact event log: schemas, parsing and canonical labels.

These are row-level projections shared by the batch jobs and the streaming ingests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.labels import canonical, treatment_label

SCORE_LOG_SCHEMA = (
    "score_id bigint, scored_ts timestamp, received_ts timestamp, model_version string, "
    "customer_id bigint, offer string, channel string, score double, propensity double, "
    "conversion bigint, payload string")

CONTACT_EVENTS_SCHEMA = (
    "event_id bigint, customer_id bigint, event_ts timestamp, received_ts timestamp, "
    "event_type string, channel string, offer string, campaign_code string, "
    "order_value double, landing_url string")

PAYLOAD_SCHEMA = ("recency bigint, history double, zip_code string, is_referral bigint, "
                  "used_discount bigint, used_bogo bigint")
PAYLOAD_FIELDS = ["recency", "history", "zip_code", "is_referral", "used_discount", "used_bogo"]

SCORE_COLUMNS = ["score_id", "scored_ts", "received_ts", "model_version", "customer_id", "offer",
                 "channel", "treatment", "score", "propensity", "conversion", "recency", "history",
                 "zip_code", "is_referral", "used_discount", "used_bogo"]


def payload_is_object(col: str = "payload") -> Column:
    """True when the text parses as a JSON object (truncated text does not)."""
    return F.json_object_keys(F.col(col)).isNotNull()


def parse_score_log(log: DataFrame) -> DataFrame:
    """Parsed scorings with a valid JSON object payload: the six features as columns
    (a missing key or JSON null gives null; other keys are ignored) and the treatment."""
    ok = log.filter(payload_is_object())
    parsed = ok.withColumn("_f", F.from_json("payload", PAYLOAD_SCHEMA))
    return parsed.select(
        "score_id", "scored_ts", "received_ts", "model_version", "customer_id", "offer", "channel",
        treatment_label().alias("treatment"), "score", "propensity", "conversion",
        *[F.col(f"_f.{c}").alias(c) for c in PAYLOAD_FIELDS])


def quarantined_scorings(log: DataFrame) -> DataFrame:
    """Raw rows whose payload is not a JSON object, with the reason."""
    return log.filter(~payload_is_object() | F.col("payload").isNull()).withColumn(
        "reason", F.lit("payload is not a JSON object"))


def canonical_events(events: DataFrame) -> DataFrame:
    """Contact events with canonical channel and offer, UTC event date, lateness flag and
    landing URL length (the URL itself can be thousands of characters and is dropped)."""
    return events.select(
        "event_id", "customer_id", "event_ts", F.to_date("event_ts").alias("event_date"), "received_ts",
        "event_type", canonical("channel", "channel").alias("channel"),
        canonical("offer", "offer").alias("offer"), "campaign_code", "order_value",
        F.length("landing_url").cast("bigint").alias("url_length"),
        ((F.unix_micros("received_ts") - F.unix_micros("event_ts")) > F.lit(3600 * 1_000_000)).alias("late"))
