"""Descriptive aggregations over customers, contacts and demand.

Each operator is one or two aggregations; small grids (bins, levels, ratios) are
generated as literal arrays and exploded, so no table is cross joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.functions.labels import CHANNEL_LEVELS, OFFER_LEVELS, ZIP_LEVELS, level_slug
from promoscope.operators.broadcasting import bounded_broadcast
from promoscope.operators.ordered import exact_quantiles, narrowed_quantiles
from promoscope.session import stored

RATE_DIMENSIONS = ["zip_code", "channel", "offer", "used_discount", "used_bogo", "is_referral"]


def _unpivot(df: DataFrame, dims: list[str], keep: list[str]) -> DataFrame:
    stack = ", ".join(f"'{d}', cast({d} as string)" for d in dims)
    return df.selectExpr(*keep, f"stack({len(dims)}, {stack}) as (dimension, level)")


def rate_by_dimension(clean: DataFrame, dims: list[str] = RATE_DIMENSIONS) -> DataFrame:
    """Count and conversion rate per (dimension, level); null levels are left out."""
    long = _unpivot(clean, dims, ["conversion"]).filter(F.col("level").isNotNull())
    return long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("conversion").cast("double")).alias("rate"))


def rate_pivot(clean: DataFrame) -> DataFrame:
    """Offer by channel matrices of count and rate; an empty cell has n 0 and rate null."""
    p = (clean.groupBy("offer").pivot("channel", CHANNEL_LEVELS)
              .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("conversion").cast("double")).alias("rate")))
    cols = [F.coalesce(F.col(f"{c}_n"), F.lit(0)).cast("bigint").alias(f"n_{level_slug(c)}")
            for c in CHANNEL_LEVELS]
    cols += [F.col(f"{c}_rate").alias(f"rate_{level_slug(c)}") for c in CHANNEL_LEVELS]
    return p.select("offer", *cols)


def composition_share(clean: DataFrame, dims=("offer", "channel", "zip_code")) -> DataFrame:
    """Share of each level among all customers and among converters, per dimension."""
    long = _unpivot(clean, list(dims), ["conversion"]).filter(F.col("level").isNotNull())
    g = long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("conversion") == 1).alias("n_conv"))
    w = Window.partitionBy("dimension")
    return g.select("dimension", "level",
                    F.try_divide(F.col("n").cast("double"), F.sum("n").over(w)).alias("share_all"),
                    F.try_divide(F.col("n_conv").cast("double"), F.sum("n_conv").over(w)).alias("share_converters"))


def histogram(df: DataFrame, col: str = "history", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max; bin b covers [lo, hi), the last includes max.
    Every bin appears. All-equal values give one bin."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if mm["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = mm["lo"], mm["hi"]
    if hi == lo:
        return vals.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(1).alias("bin"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), "n")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
                .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
                        F.when(F.col("bin") == bins, F.lit(hi))
                         .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def density_curve(df: DataFrame, col: str = "history", by: str = "offer", points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an even grid over the overall range.

    Bandwidth s n^(-1/5) with the group's sample sd. Each value adds its kernel at
    every grid point; the sums are combined map-side before the shuffle.
    """
    vals = df.select(by, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    mm = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if mm["lo"] is None:
        return df.sparkSession.createDataFrame([], f"{by} string, point int, x double, density double")
    lo, hi = mm["lo"], mm["hi"]
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = vals.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    # One row per group, broadcast after its size is measured.
    joined = vals.join(bounded_broadcast(stats), by, "inner")
    pts = joined.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.lit(lo) + F.col("point") * F.lit(step)
    u = (x - F.col("v")) / F.col("h")
    k = F.exp(-0.5 * u * u) / F.lit((2 * 3.141592653589793) ** 0.5) / F.col("h")
    agg = pts.groupBy(by, "point").agg(
        F.sum(F.when(F.col("h") > 0, k)).alias("ksum"), F.first("n").alias("n"), F.first("h").alias("h"))
    return agg.select(by, F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                      F.when(F.col("h") > 0, F.col("ksum") / F.col("n")).alias("density"))


def box_stats(df: DataFrame, col: str = "history", by: str = "conversion") -> DataFrame:
    """Quartiles (linear interpolation), whiskers at 1.5 IQR and outlier counts per group."""
    vals = df.select(by, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    q = exact_quantiles(vals, [by], "v", [0.25, 0.5, 0.75])
    qs = q.groupBy(by).agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"))
    qs = qs.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
           .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    # One row per group, broadcast after its size is measured.
    j = vals.join(bounded_broadcast(qs), by, "inner")
    agg = j.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("whisker_high"),
        F.count_if((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi"))).alias("n_outliers"))
    return agg.select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def _grid(spark, **levels) -> DataFrame:
    names = list(levels)
    df = spark.range(1).select(*[F.explode(F.array(*[F.lit(v) for v in levels[names[0]]])).alias(names[0])])
    for nm in names[1:]:
        df = df.withColumn(nm, F.explode(F.array(*[F.lit(v) for v in levels[nm]])))
    return df


def crosstab(clean: DataFrame, a: str = "offer", b: str = "zip_code",
             a_levels=OFFER_LEVELS, b_levels=ZIP_LEVELS) -> DataFrame:
    """Two-way counts over every pair of levels, zero cells included."""
    counts = clean.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(
        F.count(F.lit(1)).alias("n"))
    grid = _grid(clean.sparkSession, **{a: a_levels, b: b_levels})
    return grid.join(counts, [a, b], "left").select(a, b, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


IMPRESSION_BINS = [("0-1", 0, 1), ("1-2", 1, 2), ("2-3", 2, 3), ("3-5", 3, 5), ("5-100", 5, 100)]


def impressions_per_customer(events: DataFrame) -> DataFrame:
    """Distinct impression events per known customer. Counting distinct ids first groups
    by (customer, event), so a customer holding a large share of the log is spread out."""
    return (events.filter((F.col("event_type") == "impression") & F.col("customer_id").isNotNull())
                  .select("customer_id", "event_id").distinct()
                  .groupBy("customer_id").agg(F.count(F.lit(1)).alias("impressions")))


def rate_by_bin(clean: DataFrame, events: DataFrame, bins=IMPRESSION_BINS) -> DataFrame:
    """Conversion rate by impressions received, in right-closed bins; all bins listed."""
    imp = impressions_per_customer(events)
    j = clean.select("customer_id", "conversion").join(imp, "customer_id", "left") \
             .withColumn("impressions", F.coalesce("impressions", F.lit(0)))
    label = None
    for name, lo, hi in bins:
        cond = (F.col("impressions") > lo) & (F.col("impressions") <= hi)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    g = j.withColumn("bin", label).filter(F.col("bin").isNotNull()).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("conversion").cast("double")).alias("rate"))
    spark = clean.sparkSession
    grid = spark.createDataFrame([(n, lo, hi) for n, lo, hi in bins], "bin string, lo bigint, hi bigint")
    return grid.join(g, "bin", "left").select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                                              "rate")


def margin_bridge(clean: DataFrame, margins=(0.15, 0.30, 0.45), by: str = "offer") -> DataFrame:
    """Profit per converter = mean history x margin, per group."""
    g = clean.groupBy(by).agg(F.count(F.lit(1)).alias("n"),
                              F.avg(F.col("conversion").cast("double")).alias("cvr"),
                              F.avg("history").alias("mean_history"))
    g = g.withColumn("margin", F.explode(F.array(*[F.lit(float(m)) for m in margins])))
    return g.select(by, "margin", "n", "cvr", "mean_history",
                    (F.col("mean_history") * F.col("margin")).alias("profit_per_converter"))


# Accounting assumptions of the unit-economics view.
CONTACT_FLOOR = {"Web": 5.0, "Phone": 92.0}
CONTACT_FLOOR_OTHER = 29.0
CONTACT_PER_HISTORY = 0.006
REVENUE_DIVISOR = 12.0
COGS_SHARE = 0.68
PROMO_SHARE = {"Discount": 0.25, "Buy One Get One": 0.38}


def unit_economics(clean: DataFrame) -> DataFrame:
    """Accounting profit per customer. Everyone pays the contact cost; only converters
    bring revenue and carry goods and promotion costs (the offer is charged on purchase)."""
    base = clean.filter(F.col("history").isNotNull())
    floor = F.when(F.col("channel") == "Web", CONTACT_FLOOR["Web"]) \
             .when(F.col("channel") == "Phone", CONTACT_FLOOR["Phone"]).otherwise(CONTACT_FLOOR_OTHER)
    contact = floor + F.lit(CONTACT_PER_HISTORY) * F.col("history")
    conv = F.col("conversion") == 1
    revenue = F.when(conv, F.col("history") / REVENUE_DIVISOR).otherwise(0.0)
    share = F.when(F.col("offer") == "Discount", PROMO_SHARE["Discount"]) \
             .when(F.col("offer") == "Buy One Get One", PROMO_SHARE["Buy One Get One"]).otherwise(0.0)
    out = base.select("customer_id", revenue.alias("revenue"), contact.alias("contact_cost"),
                      (revenue * share).alias("promo_cost"))
    out = out.withColumn("cogs", F.lit(COGS_SHARE) * F.col("revenue")) \
             .withColumn("gross_pre", F.col("revenue") - F.col("cogs"))
    return out.select("customer_id", "revenue", "cogs", "gross_pre", "promo_cost", "contact_cost",
                      (F.col("gross_pre") - F.col("promo_cost") - F.col("contact_cost")).alias("gross_after"))


def economics_by_offer(econ: DataFrame, clean: DataFrame) -> DataFrame:
    """Mean revenue, costs and net per offer, with median, min and max of net profit."""
    j = econ.join(clean.select("customer_id", "offer"), "customer_id", "inner")
    med = exact_quantiles(j, ["offer"], "gross_after", [0.5]) \
        .select("offer", F.col("value").alias("median_net"))
    g = j.groupBy("offer").agg(
        F.count(F.lit(1)).alias("n"), F.avg("revenue").alias("mean_revenue"), F.avg("cogs").alias("mean_cogs"),
        F.avg("promo_cost").alias("mean_promo"), F.avg("contact_cost").alias("mean_contact"),
        F.avg("gross_after").alias("mean_net"), F.min("gross_after").alias("min_net"),
        F.max("gross_after").alias("max_net"))
    return g.join(med, "offer", "left").select(
        "offer", "n", "mean_revenue", "mean_cogs", "mean_promo", "mean_contact", "mean_net", "median_net",
        "min_net", "max_net")


def assignment_audit(clean: DataFrame) -> DataFrame:
    """Observed offers against a stated assignment rule, by expected counts.

    z = 0.35 recency / 12 + 0.45 history / (M + 1e-6) + 0.2 referral with M the median
    history; P(Discount) = 0.45 sigmoid(z - 0.55), P(BOGO) = 0.35, the rest no offer.
    """
    base = clean.filter(F.col("recency").isNotNull() & F.col("history").isNotNull()
                        & F.col("is_referral").isNotNull())
    m = exact_quantiles(base, [], "history", [0.5]).first()
    med = m["value"] if m else 0.0
    z = (0.35 * F.col("recency") / 12.0 + 0.45 * F.col("history") / F.lit(med + 1e-6)
         + 0.2 * F.col("is_referral"))
    p_disc = 0.45 / (1.0 + F.exp(-(z - 0.55)))
    probs = F.array(
        F.struct(F.lit("Discount").alias("rule_offer"), p_disc.alias("p")),
        F.struct(F.lit("Buy One Get One").alias("rule_offer"), F.lit(0.35).alias("p")),
        F.struct(F.lit("No Offer").alias("rule_offer"), (1.0 - p_disc - 0.35).alias("p")))
    long = base.select(F.col("offer").alias("observed_offer"), F.explode(probs).alias("r"))
    return long.groupBy("observed_offer", F.col("r.rule_offer").alias("rule_offer")).agg(
        F.count(F.lit(1)).alias("n_observed"), F.sum("r.p").alias("expected"))


def daily_item_demand(demand: DataFrame) -> DataFrame:
    """Units per (item, day) over all stores after collapsing exact repeats, with the
    number of stores that reported."""
    d = demand.dropDuplicates()
    return d.groupBy("item_id", "sale_date").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.countDistinct("store_code").cast("bigint").alias("stores"))


OFFER_UPLIFT = {"No Offer": 1.0, "Discount": 1.22, "Buy One Get One": 1.35}


def stockout_rate(daily: DataFrame, ratios=None, safety: float = 1.12) -> DataFrame:
    """Share of item-days whose demand times an offer's uplift exceeds stock set at
    ratio x safety x the item's mean daily demand."""
    ratios = ratios if ratios is not None else [0.85 + i * (1.45 - 0.85) / 34 for i in range(35)]
    d = daily.filter(F.col("units").isNotNull())
    # An item has at most one row per day, so this window holds a bounded number of rows.
    d = d.withColumn("mean", F.avg("units").over(Window.partitionBy("item_id")))
    grid = F.array(*[F.struct(F.lit(o).alias("offer"), F.lit(u).alias("uplift"), F.lit(float(r)).alias("ratio"))
                     for o, u in OFFER_UPLIFT.items() for r in ratios])
    long = d.select("units", "mean", F.explode(grid).alias("g"))
    hit = (F.col("units") * F.col("g.uplift")) > (F.col("g.ratio") * F.lit(safety) * F.col("mean"))
    return long.groupBy(F.col("g.offer").alias("offer"), F.col("g.ratio").alias("ratio")).agg(
        F.avg(hit.cast("double")).alias("stockout_rate"))


FATIGUE_START = dt.date(2026, 1, 5)
FATIGUE_DAYS = 84
FATIGUE_DECAY = 0.04
FATIGUE_GROWTH = 0.008
CONTACT_TYPES = ("impression", "open", "click")


def fatigue_value_panel(clean: DataFrame, events: DataFrame, start: dt.date = FATIGUE_START,
                        days: int = FATIGUE_DAYS) -> DataFrame:
    """Value = base x exp(-0.04 x contacts so far) x (1 + 0.008 t) per customer and day,
    summarised per day (mean, p10, p90, mean contacts of the day).

    Contacts are distinct events per (customer, day). Between two days with contacts the
    running total stands still, so what is exchanged and stored is one row per such span. The
    rows per customer and day are made from it wherever they are summed up.
    """
    base = clean.filter(F.col("history").isNotNull()).select(
        "customer_id", F.col("history").alias("base"), F.lit(0).alias("day"), F.lit(0).alias("contact"))
    t = F.datediff(F.to_date(F.col("event_ts")), F.lit(start))
    contacts = (events.filter(F.col("event_type").isin(*CONTACT_TYPES) & F.col("customer_id").isNotNull())
                      .select("customer_id", t.alias("day"), "event_id")
                      .filter((F.col("day") >= 0) & (F.col("day") < days))
                      .distinct()
                      .select("customer_id", F.lit(None).cast("double").alias("base"), "day", F.lit(1).alias("contact")))
    by_day = base.unionByName(contacts).groupBy("customer_id", "day").agg(
        F.max("base").alias("base"), F.sum("contact").alias("contacts"))
    # One customer's days, at most ``days`` rows.
    own = Window.partitionBy("customer_id").orderBy("day")
    spans = by_day.select(
        F.first("base").over(own).alias("base"), "day", F.lead("day", 1, days).over(own).alias("until"), "contacts",
        F.sum("contacts").over(own).alias("cum")).filter("base is not null")
    panel = stored(spans, "fatigue-spans").select("*", F.explode(F.sequence("day", F.col("until") - 1)).alias("period")).select(
        "period", F.when(F.col("period") == F.col("day"), F.col("contacts")).otherwise(F.lit(0)).alias("contacts"),
        (F.col("base") * F.exp(-FATIGUE_DECAY * F.col("cum")) * (1 + FATIGUE_GROWTH * F.col("period"))).alias("value"))
    q = narrowed_quantiles(panel, ["period"], "value", [0.1, 0.9])
    qs = q.groupBy("period").agg(F.max(F.when(F.col("p") == 0.1, F.col("value"))).alias("p10"),
                                 F.max(F.when(F.col("p") == 0.9, F.col("value"))).alias("p90"))
    g = panel.groupBy("period").agg(F.avg("value").alias("mean_value"),
                                    F.avg(F.col("contacts").cast("double")).alias("mean_contacts"))
    return g.join(qs, "period", "left").select(
        F.col("period").cast("int"), F.date_add(F.lit(start), F.col("period")).alias("day"),
        "mean_value", "p10", "p90", "mean_contacts")


def spend_quantiles_approx(clean: DataFrame, col: str = "history", by: str = "offer",
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles 1..99 per group from a mergeable sketch; the rank error is
    at most n / accuracy and every value returned is an observed one."""
    probs = [round(i / 100, 2) for i in range(1, 100)]
    g = clean.filter(F.col(col).isNotNull() & ~F.isnan(col)).groupBy(by).agg(
        F.percentile_approx(col, probs, accuracy).alias("qs"))
    return g.select(by, F.posexplode("qs").alias("i", "value")).select(
        by, ((F.col("i") + 1) / 100.0).alias("p"), "value")


FUNNEL_STEPS = ("impression", "open", "click", "purchase")


def contact_funnel(events: DataFrame) -> DataFrame:
    """Contact funnel per campaign code, offer and channel: distinct customers reaching each
    step (impression, open, click, purchase), step-to-step rates and net purchase value.

    Rows that are equal in event_id are copies of one event. That matters only to the value
    of purchases, which are summed apart; all else a customer did within a campaign, offer and
    channel becomes one row before the shuffle. Anonymous events are left out."""
    from promoscope.sources.logs import canonical_events
    ev = canonical_events(events).filter(F.col("customer_id").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS))
    keys = ["campaign_code", "offer", "channel"]
    reached = (ev.groupBy(*keys, "customer_id").agg(*[F.max(F.col("event_type") == s).alias(s) for s in FUNNEL_STEPS])
                 .groupBy(*keys).agg(*[F.count_if(s).alias(f"{s}s") for s in FUNNEL_STEPS]))
    revenue = (ev.filter(F.col("event_type") == "purchase").groupBy(*keys, "event_id").agg(F.max("order_value").alias("_value"))
                 .groupBy(*keys).agg(F.sum("_value").alias("revenue")))
    # Added up rather than joined, so that groups with a missing offer or channel keep their value.
    out = reached.unionByName(revenue, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.sum(f"{s}s").alias(f"{s}s") for s in FUNNEL_STEPS], F.sum("revenue").alias("revenue"))
    return out.select(*keys, *[f"{s}s" for s in FUNNEL_STEPS],
                      F.try_divide(F.col("opens").cast("double"), F.col("impressions")).alias("open_rate"),
                      F.try_divide(F.col("clicks").cast("double"), F.col("opens")).alias("click_rate"),
                      F.try_divide(F.col("purchases").cast("double"), F.col("clicks")).alias("purchase_rate"),
                      "revenue")
