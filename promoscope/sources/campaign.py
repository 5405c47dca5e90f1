"""The campaign customer file: schema checks, cleaning, quarantine and profiling.

One row per customer with six covariates, the offer and channel the customer got,
and the 0/1 conversion outcome. The raw file repeats rows, carries label variants
and may hold NaN or unknown labels; ``clean_campaign`` turns it into one clean row
per customer and ``quarantine_campaign`` keeps the rejected rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.functions.labels import canonical

REQUIRED_COLUMNS = [
    "customer_id", "recency", "history", "used_discount", "used_bogo",
    "zip_code", "is_referral", "channel", "offer", "conversion",
]
COLUMN_TYPES = {
    "customer_id": "bigint", "recency": "bigint", "history": "double",
    "used_discount": "bigint", "used_bogo": "bigint", "zip_code": "string",
    "is_referral": "bigint", "channel": "string", "offer": "string", "conversion": "bigint",
}
FLAG_COLUMNS = ["used_discount", "used_bogo", "is_referral"]
NUMERIC_COVARIATES = ["recency", "history", "used_discount", "used_bogo", "is_referral"]
CATEGORICAL_COLUMNS = ["zip_code", "channel", "offer"]


class MissingColumnsError(ValueError):
    """Raised when required columns are absent; lists every missing one."""


def read_campaign_file(spark, path: str, fmt: str | None = None) -> DataFrame:
    """Reads a raw campaign file: CSV with a header row, or Parquet.

    The format comes from ``fmt`` or from the path's extension (``.csv`` means CSV,
    anything else Parquet). CSV columns are read as text and cast by name when cleaned,
    so column order does not matter and no schema-inference pass is made over the file."""
    kind = (fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")).lower()
    if kind == "csv":
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    if kind == "parquet":
        return spark.read.parquet(path)
    raise ValueError(f"unsupported campaign file format: {kind}")


def check_required(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")


def _typed(df: DataFrame) -> DataFrame:
    cols = []
    for c in REQUIRED_COLUMNS:
        col = F.col(c).cast(COLUMN_TYPES[c])
        if COLUMN_TYPES[c] == "double":
            col = F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)
        cols.append(col.alias(c))
    return df.select(*cols)


def _with_canonical(df: DataFrame) -> DataFrame:
    return (df.withColumn("_zip", canonical("zip_code", "zip_code"))
              .withColumn("_channel", canonical("channel", "channel"))
              .withColumn("_offer", canonical("offer", "offer")))


def _reject_reason() -> F.Column:
    def bad_flag(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
    return (F.when(F.col("offer").isNull(), F.lit("offer missing"))
             .when(F.col("_offer").isNull(), F.lit("offer unknown"))
             .when(F.col("channel").isNull(), F.lit("channel missing"))
             .when(F.col("_channel").isNull(), F.lit("channel unknown"))
             .when(F.col("conversion").isNull(), F.lit("conversion missing"))
             .when(~F.col("conversion").isin(0, 1), F.lit("conversion not 0/1"))
             .when(bad_flag("used_discount"), F.lit("used_discount not 0/1"))
             .when(bad_flag("used_bogo"), F.lit("used_bogo not 0/1"))
             .when(bad_flag("is_referral"), F.lit("is_referral not 0/1")))


def _deduplicated(raw: DataFrame) -> DataFrame:
    check_required(raw)
    # Rows sharing a customer_id are copies, so collapsing exact repeats leaves one row per
    # key. The distinct runs as a hash aggregate combined map-side first, so a heavily
    # repeated row is reduced before the shuffle.
    return _with_canonical(_typed(raw).dropDuplicates())


def clean_campaign(raw: DataFrame) -> DataFrame:
    """One clean row per customer with canonical labels.

    Fails listing every missing required column. Rejected rows (see
    ``quarantine_campaign``) are left out; an unknown area becomes null.
    """
    df = _deduplicated(raw)
    return (df.filter(_reject_reason().isNull())
              .select("customer_id", "recency", "history", "used_discount", "used_bogo",
                      F.col("_zip").alias("zip_code"), "is_referral",
                      F.col("_channel").alias("channel"), F.col("_offer").alias("offer"),
                      "conversion"))


def quarantine_campaign(raw: DataFrame) -> DataFrame:
    """Rows that cannot be used, with their raw values and the reason."""
    df = _deduplicated(raw)
    return (df.withColumn("reason", _reject_reason())
              .filter(F.col("reason").isNotNull())
              .select(*REQUIRED_COLUMNS, "reason"))


def assign_row_id(clean: DataFrame, order_col: str = "customer_id") -> DataFrame:
    """Dense 0-based row number in ascending ``order_col`` (distributed ordered scan)."""
    from promoscope.operators.ordered import ordered_positions
    pos = ordered_positions(clean.select(order_col), [], [F.col(order_col).asc()])
    return pos.select(order_col, F.col("_pos").alias("row_id"))


def quality_profile(raw: DataFrame) -> DataFrame:
    """Rows, nulls (NaN counted as null) and type per column, plus the overall rate.

    One pass with one aggregate per column, then an unpivot of that single row.
    """
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in fields:
        c = F.col(f.name)
        isnull = c.isNull()
        if f.dataType.typeName() in ("double", "float"):
            isnull = isnull | F.isnan(c)
        aggs.append(F.count_if(isnull).alias(f"_null_{f.name}"))
    conv = F.col("conversion")
    aggs.append(F.avg(conv.cast("double")).alias("_rate") if "conversion" in raw.columns
                else F.lit(None).cast("double").alias("_rate"))
    row = raw.agg(*aggs)
    stack = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', _null_{f.name}" for f in fields)
    return row.selectExpr(
        f"stack({len(fields)}, {stack}) as (column_name, data_type, n_null)",
        "_n as n_rows", "_rate as conversion_rate",
    ).select("column_name", "data_type", F.col("n_rows").cast("bigint"),
             F.col("n_null").cast("bigint"), "conversion_rate")


def category_domains(raw: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """Each raw value of the categorical columns with its count and canonical label."""
    stack = ", ".join(f"'{c}', {c}" for c in columns)
    long = raw.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, raw_value)")
    counted = long.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("n"))
    canon = F.lit(None).cast("string")
    for c in columns:
        canon = F.when(F.col("column_name") == c, canonical("raw_value", c)).otherwise(canon)
    return counted.select("column_name", "raw_value", canon.alias("canonical"), "n")


# The clean customer table in DuckDB SQL, for reference queries written over the raw
# tables: one row per customer, canonical labels, rejected rows left out.
CLEAN_CUSTOMERS_SQL = """
raw AS (SELECT DISTINCT ON (customer_id) * FROM campaign_customers),
canon AS (
  SELECT customer_id, recency,
         CASE WHEN isnan(history) THEN NULL ELSE history END AS history,
         used_discount, used_bogo,
         CASE lower(trim(zip_code)) WHEN 'urban' THEN 'Urban' WHEN 'surburban' THEN 'Surburban'
              WHEN 'suburban' THEN 'Surburban' WHEN 'rural' THEN 'Rural' END AS zip_code,
         is_referral,
         CASE lower(trim(channel)) WHEN 'web' THEN 'Web' WHEN 'phone' THEN 'Phone'
              WHEN 'multichannel' THEN 'Multichannel' WHEN 'multi-channel' THEN 'Multichannel' END AS channel,
         CASE lower(trim(offer)) WHEN 'buy one get one' THEN 'Buy One Get One' WHEN 'bogo' THEN 'Buy One Get One'
              WHEN 'discount' THEN 'Discount' WHEN 'no offer' THEN 'No Offer' END AS offer,
         conversion
  FROM raw),
clean AS (
  SELECT * FROM canon
  WHERE offer IS NOT NULL AND channel IS NOT NULL AND conversion IN (0, 1)
    AND coalesce(used_discount IN (0, 1), true) AND coalesce(used_bogo IN (0, 1), true)
    AND coalesce(is_referral IN (0, 1), true))
"""

LOAD_CAMPAIGN_SQL = "WITH " + CLEAN_CUSTOMERS_SQL + """
SELECT customer_id, recency, history, used_discount, used_bogo, zip_code, is_referral, channel, offer, conversion
FROM clean
"""

QUALITY_PROFILE_SQL = """
WITH t AS (SELECT * FROM campaign_customers),
n AS (SELECT count(*) AS n_rows, avg(conversion) AS rate FROM t)
SELECT c.column_name, c.data_type, n.n_rows, c.n_null, n.rate AS conversion_rate
FROM (
  SELECT 'customer_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE customer_id IS NULL) AS n_null FROM t
  UNION ALL SELECT 'recency', 'bigint', count(*) FILTER (WHERE recency IS NULL) FROM t
  UNION ALL SELECT 'history', 'double', count(*) FILTER (WHERE history IS NULL OR isnan(history)) FROM t
  UNION ALL SELECT 'used_discount', 'bigint', count(*) FILTER (WHERE used_discount IS NULL) FROM t
  UNION ALL SELECT 'used_bogo', 'bigint', count(*) FILTER (WHERE used_bogo IS NULL) FROM t
  UNION ALL SELECT 'zip_code', 'string', count(*) FILTER (WHERE zip_code IS NULL) FROM t
  UNION ALL SELECT 'is_referral', 'bigint', count(*) FILTER (WHERE is_referral IS NULL) FROM t
  UNION ALL SELECT 'channel', 'string', count(*) FILTER (WHERE channel IS NULL) FROM t
  UNION ALL SELECT 'offer', 'string', count(*) FILTER (WHERE offer IS NULL) FROM t
  UNION ALL SELECT 'conversion', 'bigint', count(*) FILTER (WHERE conversion IS NULL) FROM t
) c, n
"""

CATEGORY_DOMAINS_SQL = """
WITH long AS (
  SELECT 'zip_code' AS column_name, zip_code AS raw_value FROM campaign_customers
  UNION ALL SELECT 'channel', channel FROM campaign_customers
  UNION ALL SELECT 'offer', offer FROM campaign_customers)
SELECT column_name, raw_value,
  CASE column_name
    WHEN 'zip_code' THEN CASE lower(trim(raw_value)) WHEN 'urban' THEN 'Urban' WHEN 'surburban' THEN 'Surburban'
                          WHEN 'suburban' THEN 'Surburban' WHEN 'rural' THEN 'Rural' END
    WHEN 'channel' THEN CASE lower(trim(raw_value)) WHEN 'web' THEN 'Web' WHEN 'phone' THEN 'Phone'
                          WHEN 'multichannel' THEN 'Multichannel' WHEN 'multi-channel' THEN 'Multichannel' END
    ELSE CASE lower(trim(raw_value)) WHEN 'buy one get one' THEN 'Buy One Get One' WHEN 'bogo' THEN 'Buy One Get One'
              WHEN 'discount' THEN 'Discount' WHEN 'no offer' THEN 'No Offer' END
  END AS canonical,
  count(*) AS n
FROM long GROUP BY column_name, raw_value
"""

ASSIGN_ROW_ID_SQL = "WITH " + CLEAN_CUSTOMERS_SQL + """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS row_id FROM clean
"""
