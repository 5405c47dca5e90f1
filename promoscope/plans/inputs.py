"""Shared inputs of the jobs: clean customers, cost scenarios, model weights, score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promoscope.sources.campaign import clean_campaign
from promoscope.sources.tables import read_table

LATEST_MODEL = "resp-2026.02"
PREVIOUS_MODEL = "resp-2025.11"


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_customers")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per customer (see ``promoscope.sources.campaign.clean_campaign``)."""
    return clean_campaign(raw_customers(spark, data_dir))


def cost_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cost_scenarios")


def weights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")


def contact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_events")


def item_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_demand")


def score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")
