"""Reading the campaign file as CSV or Parquet gives the same clean customers."""

from __future__ import annotations

import tempfile

import pytest

from promoscope.sources.campaign import MissingColumnsError, clean_campaign, read_campaign_file

COLUMNS = ["customer_id", "recency", "history", "used_discount", "used_bogo", "zip_code", "is_referral",
           "channel", "offer", "conversion"]


def _raw_rows():
    # Made-up campaign rows: label variants, a repeated row, a NaN spend, an unknown offer
    # and a bad flag, in the shapes a raw export carries.
    return [
        (1, 3, 120.5, 1, 0, "Urban", 0, "Web", "Discount", 1),
        (1, 3, 120.5, 1, 0, "Urban", 0, "Web", "Discount", 1),
        (2, 10, float("nan"), 0, 1, "Surburban", 1, "phone", "buy one get one", 0),
        (3, 7, 88.0, 0, 0, "Rural", 0, "Multichannel", "Mystery", 0),
        (4, 1, 45.25, 2, 0, "Rural", 1, "Web", "No Offer", 0),
        (5, 12, 310.0, 1, 1, "Urban", 0, "Web", "No Offer", 1),
    ]


def test_csv_and_parquet_clean_alike(spark):
    folder = tempfile.mkdtemp(prefix="campaign-src-")
    df = spark.createDataFrame(_raw_rows(), ", ".join(
        f"{c} {'double' if c == 'history' else 'string' if c in ('zip_code', 'channel', 'offer') else 'bigint'}"
        for c in COLUMNS))
    df.write.parquet(f"{folder}/campaign.parquet")
    df.select(*reversed(COLUMNS)).write.option("header", True).csv(f"{folder}/campaign.csv")
    from_parquet = clean_campaign(read_campaign_file(spark, f"{folder}/campaign.parquet"))
    from_csv = clean_campaign(read_campaign_file(spark, f"{folder}/campaign.csv"))

    def key(r):
        return tuple(r[c] for c in COLUMNS)
    a = sorted(from_parquet.collect(), key=lambda r: r["customer_id"])
    b = sorted(from_csv.collect(), key=lambda r: r["customer_id"])
    assert [key(r) for r in a] == [key(r) for r in b]
    assert [r["customer_id"] for r in a] == [1, 2, 5]
    assert b[1]["history"] is None and b[1]["offer"] == "Buy One Get One"


def test_missing_columns_are_listed(spark):
    folder = tempfile.mkdtemp(prefix="campaign-src-")
    spark.createDataFrame([(1, 2)], "customer_id bigint, recency bigint").write.option("header", True) \
        .csv(f"{folder}/short.csv")
    with pytest.raises(MissingColumnsError, match="history.*conversion"):
        clean_campaign(read_campaign_file(spark, f"{folder}/short.csv"))
