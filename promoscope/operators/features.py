"""Feature preparation, labels, splits and resampling over clean customers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.keyhash import key_hash, key_uniform
from promoscope.functions.labels import (
    CHANNEL_LEVELS, OFFER_LEVELS, TREATMENT_LABELS, ZIP_LEVELS, level_slug, split_treatment,
    treatment_label,
)
from promoscope.operators.ordered import exact_quantiles, ordered_positions
from promoscope.operators.sampling import top_n_per_group
from promoscope.sources.campaign import NUMERIC_COVARIATES, REQUIRED_COLUMNS

def decode_labels(df: DataFrame, labels: dict[str, dict]) -> DataFrame:
    """Adds a column ``<column>_label`` for each column named in ``labels``.

    ``labels`` maps a column's codes to what a report shows for them, in whatever language
    it is written. A code without an entry keeps its own value as text; null stays null.
    """
    shown = {}
    for column, names in labels.items():
        text = F.col(column).cast("string")
        shown[f"{column}_label"] = F.coalesce(*[F.when(F.col(column) == F.lit(code), F.lit(name)) for code, name in names.items()], text)
    return df.withColumns(shown)


def joint_treatment(clean: DataFrame) -> DataFrame:
    """Treatment label 'offer | channel' and its two parts split back."""
    t = clean.select("customer_id", treatment_label().alias("treatment"))
    offer, channel = split_treatment("treatment")
    return t.select("customer_id", "treatment", offer.alias("offer_part"),
                    channel.alias("channel_part"))


def impute_values(clean: DataFrame) -> dict:
    """Fill values: exact median of each numeric covariate, most frequent area.

    All five medians come from one distributed ordered scan over the unpivoted
    columns; the mode is a small aggregate. Only these six numbers reach the driver.
    """
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in NUMERIC_COVARIATES)
    long = clean.selectExpr("customer_id", f"stack({len(NUMERIC_COVARIATES)}, {stack}) as (column_name, v)")
    med = exact_quantiles(long, ["column_name"], "v", [0.5]).collect()
    fill = {r["column_name"]: r["value"] for r in med}
    top = (clean.filter(F.col("zip_code").isNotNull()).groupBy("zip_code").count()
                .orderBy(F.col("count").desc(), F.col("zip_code").asc()).limit(1).collect())
    fill["zip_code"] = top[0]["zip_code"] if top else None
    return fill


def impute(clean: DataFrame, fill: dict | None = None) -> DataFrame:
    """Nulls in the covariates replaced by the training medians and the modal area."""
    fill = fill or impute_values(clean)
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(fill.get(c))).alias(c) for c in NUMERIC_COVARIATES]
    return clean.select("customer_id", *cols,
                        F.coalesce(F.col("zip_code"), F.lit(fill.get("zip_code"))).alias("zip_code"))


def standardize_params(imputed: DataFrame, cols=NUMERIC_COVARIATES, population: bool = True) -> dict:
    sd = F.stddev_pop if population else F.stddev_samp
    row = imputed.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[sd(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        s = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"] or 0.0, s if s and s > 0 else 1.0)
    return out


def standardize(imputed: DataFrame, params: dict | None = None) -> DataFrame:
    """(x - mean) / population sd over all rows; a constant column is divided by 1."""
    params = params or standardize_params(imputed)
    return imputed.select("customer_id", *[
        ((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in params.items()])


def one_hot_columns(col: str, levels: list[str], prefix: str) -> list[Column]:
    return [(F.col(col) == F.lit(lv)).cast("double").alias(f"{prefix}_{level_slug(lv)}")
            for lv in levels]


def one_hot(imputed_with_labels: DataFrame) -> DataFrame:
    """0/1 indicators per canonical level of area, offer and channel; none dropped."""
    return imputed_with_labels.select(
        "customer_id",
        *one_hot_columns("zip_code", ZIP_LEVELS, "zip"),
        *one_hot_columns("offer", OFFER_LEVELS, "offer"),
        *one_hot_columns("channel", CHANNEL_LEVELS, "channel"))


def ordinal_encode(raw: DataFrame) -> DataFrame:
    """Trimmed area label (case kept) as an ordinal: Urban 0, Surburban/Suburban 1, Rural 2,
    anything else 1."""
    z = F.trim(F.col("zip_code"))
    code = (F.when(z == "Urban", 0).when(z.isin("Surburban", "Suburban"), 1)
             .when(z == "Rural", 2).otherwise(1))
    return raw.dropDuplicates(["customer_id"]).select(
        "customer_id", code.cast("bigint").alias("zip_ordinal"))


def _ind(col: str, level: str) -> Column:
    return F.when(F.col(col) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))


def covariate_scaling(clean: DataFrame) -> tuple[dict, dict]:
    """The fill value of each covariate, and mean and standard deviation of each numeric one once filled."""
    fill = impute_values(clean)
    return fill, standardize_params(impute(clean, fill))


def feature_matrix(clean: DataFrame, scaling: tuple[dict, dict] | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Three feature arrays per customer: base (8), full (14) and outcome (17).

    Medians, modes, means and standard deviations are fitted once over all rows (or given
    as ``scaling``) and applied in one projection, which also passes on the columns named
    in ``keep``. A covariate without any value is 0 for everyone.
    """
    fill, params = scaling or covariate_scaling(clean)
    z = [((F.coalesce(F.col(c).cast("double"), F.lit(fill.get(c, m))) - F.lit(m)) / F.lit(s))
         for c, (m, s) in params.items()]
    zip_filled = F.coalesce(F.col("zip_code"), F.lit(fill["zip_code"]))
    zip_ind = [F.when(zip_filled == F.lit(lv), 1.0).otherwise(0.0) for lv in ZIP_LEVELS]
    base = z + zip_ind
    full = base + [_ind("offer", lv) for lv in OFFER_LEVELS] + [_ind("channel", lv) for lv in CHANNEL_LEVELS]
    t = treatment_label()
    outcome = base + [F.when(t == F.lit(lbl), 1.0).otherwise(0.0) for lbl in TREATMENT_LABELS]
    return clean.select("customer_id", *keep, F.array(*base).alias("base"), F.array(*full).alias("full"),
                        F.array(*outcome).alias("outcome"))


def row_text(clean: DataFrame) -> DataFrame:
    """Each customer as one line of 'name=value' phrases (no key, no outcome)."""
    used = ["recency", "history", "used_discount", "used_bogo", "zip_code", "is_referral", "channel", "offer"]
    complete = clean.dropna(subset=used)
    text = F.concat_ws(
        " ",
        F.concat(F.lit("recency_months="), F.format_string("%.2f", F.round(F.col("recency").cast("double"), 2))),
        F.concat(F.lit("history_value="), F.format_string("%.2f", F.round(F.col("history"), 2))),
        F.concat(F.lit("used_discount="), F.col("used_discount").cast("string")),
        F.concat(F.lit("used_bogo="), F.col("used_bogo").cast("string")),
        F.concat(F.lit("zip_area="), F.col("zip_code")),
        F.concat(F.lit("referral="), F.col("is_referral").cast("string")),
        F.concat(F.lit("channel="), F.col("channel")),
        F.concat(F.lit("offer="), F.col("offer")),
    )
    return complete.select("customer_id", text.alias("text"))


def _class_positions(clean: DataFrame, label: str, seed: int, salt: str) -> DataFrame:
    keyed = clean.select("customer_id", label,
                         key_hash(seed, salt, "customer_id").alias("_h"))
    return ordered_positions(keyed, [label], [F.col("_h").asc(), F.col("customer_id").asc()])


def _largest_remainder(counts: dict, total_take: int) -> dict:
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total_take * v / n for k, v in counts.items()}
    take = {k: math.floor(x) for k, x in exact.items()}
    left = total_take - sum(take.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - take[k]), str(k)))
    for k in order[:left]:
        take[k] += 1
    return take


def stratified_split(clean: DataFrame, test_share: float = 0.25, seed: int = 42,
                     label: str = "conversion") -> DataFrame:
    """Train/test split keeping the class ratio: t = ceil(share n) test rows,
    per-class quotas by largest remainder, members chosen by seeded key hash."""
    pos = _class_positions(clean, label, seed, "split")
    counts = {r[label]: r["_n"] for r in pos.groupBy(label).agg(F.first("_n").alias("_n")).collect()}
    n = sum(counts.values())
    quotas = _largest_remainder(counts, math.ceil(test_share * n))
    quota = F.lit(0)
    for k, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(k), F.lit(q)).otherwise(quota)
    return pos.select("customer_id", F.when(F.col("_pos") < quota, "test").otherwise("train").alias("split"))


def stratified_folds(clean: DataFrame, k: int = 5, seed: int = 42, label: str = "conversion") -> DataFrame:
    """k shuffled folds balanced by class: the seeded rank within class modulo k."""
    pos = _class_positions(clean, label, seed, "fold")
    return pos.select("customer_id", F.pmod(F.col("_pos"), F.lit(k)).cast("int").alias("fold"))


def bootstrap_resample(clean: DataFrame, replicates: int = 200, size: int = 15000, seed: int = 42,
                       label: str = "conversion") -> DataFrame:
    """Class-balanced bootstrap weights: per replicate n0 = min(negatives, n div 2) draws from
    the negatives and min(positives, n - n0) from the positives, with replacement, where
    n = min(size, N). Draws are generated and counted in Spark; each is a hashed index into
    the class's seeded ordering."""
    spark = clean.sparkSession
    pos = _class_positions(clean, label, seed, "boot")
    counts = {r[label]: r["_n"] for r in pos.groupBy(label).agg(F.first("_n").alias("_n")).collect()}
    neg, posn = counts.get(0, 0), counts.get(1, 0)
    n = min(size, neg + posn)
    n0 = min(neg, n // 2)
    n1 = min(posn, n - n0)
    parts = []
    for cls, draws, class_n in ((0, n0, neg), (1, n1, posn)):
        if draws <= 0:
            continue
        d = spark.range(0, replicates * draws).select(
            (F.col("id") / F.lit(draws)).cast("int").alias("replicate"),
            F.lit(cls).cast("bigint").alias(label),
            F.floor(key_uniform(seed, f"draw{cls}", "id") * F.lit(class_n)).cast("long").alias("_pos"))
        parts.append(d)
    if not parts:
        return spark.createDataFrame([], "replicate int, customer_id bigint, weight bigint")
    draws_df = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counted = draws_df.groupBy("replicate", label, "_pos").agg(F.count(F.lit(1)).alias("weight"))
    return (counted.join(pos.select(label, "_pos", "customer_id"), on=[label, "_pos"], how="inner")
                   .select("replicate", "customer_id", "weight"))


def sample_rows(clean: DataFrame, n: int = 1000, seed: int = 42, by: str | None = "offer") -> DataFrame:
    """Exactly min(n, group size) customers per group, uniformly without replacement."""
    key = key_uniform(seed, "sample", "customer_id")
    groups = [by] if by else []
    picked = top_n_per_group(clean, groups, key, n, "customer_id")
    return picked.select(*REQUIRED_COLUMNS)


def representative_rows(clean: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """First converter and non-converter, highest spend and most recent buyer (ties to the
    smallest id, nulls never win), padded to k with seeded random customers."""
    cid = F.col("customer_id")
    row = clean.agg(
        F.min(F.when(F.col("conversion") == 1, cid)).alias("a"),
        F.min(F.when(F.col("conversion") == 0, cid)).alias("b"),
        F.max_by(cid, F.when(F.col("history").isNotNull(), F.struct(F.col("history"), -cid))).alias("c"),
        F.min_by(cid, F.when(F.col("recency").isNotNull(), F.struct(F.col("recency"), cid))).alias("d"),
    ).first()
    picks = []
    for v in (row["a"], row["b"], row["c"], row["d"]):
        if v is not None and v not in picks:
            picks.append(v)
    need = k - len(picks)
    if need > 0:
        pad = (clean.select("customer_id", key_hash(seed, "pad", "customer_id").alias("_h"))
                    .filter(~F.col("customer_id").isin(picks) if picks else F.lit(True))
                    .orderBy("_h", "customer_id").limit(need).collect())
        picks += [r["customer_id"] for r in pad]
    return clean.filter(F.col("customer_id").isin(picks[:k])).select(*REQUIRED_COLUMNS)
