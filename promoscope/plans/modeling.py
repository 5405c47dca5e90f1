"""Model fitting jobs: response models on a holdout, outcome and propensity models,
out-of-fold scores, doubly robust effects on a holdout, principal components, k-means,
and the pilot cohorts and their sizes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.functions.keyhash import key_uniform
from promoscope.functions.labels import TREATMENT_LABELS, TREATMENTS, treatment_label
from promoscope.operators import causal, evaluation, features, latent, models, neighbors, pilot, scoring, segments
from promoscope.operators.causal import treatment_index
from promoscope.plans import targeting
from promoscope.plans.inputs import PREVIOUS_MODEL, clean_customers, weights_table
from promoscope.session import checkpoint, fresh_dir


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_customers(spark, data_dir)
    fm = features.feature_matrix(clean)
    cols = clean.select("customer_id", "conversion", "offer", "channel",
                        treatment_label().alias("treatment"), treatment_index().alias("t"))
    return checkpoint(fm.join(cols, "customer_id", "inner"))


def _with_split(spark: SparkSession, data_dir: str, fm: DataFrame | None = None) -> DataFrame:
    """``fm``, or the features prepared anew, with each customer's split."""
    clean = clean_customers(spark, data_dir)
    fm = _features(spark, data_dir) if fm is None else fm
    return checkpoint(fm.join(features.stratified_split(clean), "customer_id", "inner"))


@dataclass
class ResponseModel:
    """A conversion model fitted on all customers of a run.

    ``terms`` are its (term, weight) pairs over raw columns. ``scores`` has one row per
    customer: its clean columns and ``p``, its probability under each of the nine
    treatments, missing covariates filled."""

    terms: list[tuple[str, float]]
    scores: DataFrame


def fit_response_model(clean: DataFrame) -> ResponseModel:
    """Fits the outcome model on every clean customer and scores them all with it."""
    scaling = features.covariate_scaling(clean)
    fm = checkpoint(features.feature_matrix(clean, scaling, keep=tuple(c for c in clean.columns if c != "customer_id")))
    fit = models.fit_logistic(fm, "outcome", "conversion", models.penalty_for(fm.count()))
    scores = fm.select(*clean.columns, models.outcome_counterfactuals("base", fit).alias("p"), F.lit(True).alias("_complete"))
    return ResponseModel(models.outcome_weights(fit, scaling[1]), scores)


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the conversion model on base features plus treatment indicators."""
    fm = _features(spark, data_dir)
    n = fm.count()
    fit = models.fit_logistic(fm, "outcome", "conversion", models.penalty_for(n))
    terms = models.outcome_terms(models.BASE_TERM_NAMES)
    rows = [(terms[0], fit["intercept"])] + [(t, float(c)) for t, c in zip(terms[1:], fit["coef"])]
    return spark.createDataFrame(rows, "term string, coef double")


def propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of every treatment from a multinomial model."""
    fm = _features(spark, data_dir)
    n = fm.count()
    fit = models.fit_multinomial(fm, "base", "t", models.penalty_for(n), len(TREATMENTS))
    labels = F.array(*[F.lit(label) for label in TREATMENT_LABELS])
    return fm.select("customer_id", F.posexplode(models.softmax("base", fit)).alias("t", "propensity")).select(
        "customer_id", F.element_at(labels, F.col("t") + 1).alias("treatment"), "propensity")


def base_scores(spark: SparkSession, data_dir: str, fm: DataFrame | None = None) -> DataFrame:
    """In-sample conversion score from base features, penalty 0.01/2 ||w||^2."""
    fm = _features(spark, data_dir) if fm is None else fm
    fit = models.fit_logistic(fm, "base", "conversion", 0.01)
    return fm.select("customer_id", models.logistic_score("base", fit).alias("score"))


def uplift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's conversion probability under every offer, from one model per offer
    fitted on the customers who got it, and what each promotion adds to No Offer.

    An offer that every one of its customers took, or none did, has no model: its columns
    are null."""
    clean = clean_customers(spark, data_dir)
    fm = checkpoint(features.feature_matrix(clean, keep=("offer", "conversion")))
    outcomes = {r["offer"]: (r["n"], r["bought"]) for r in fm.groupBy("offer").agg(
        F.count(F.lit(1)).alias("n"), F.sum("conversion").alias("bought")).collect()}
    scores = {}
    for name, offer in (("p_none", "No Offer"), ("p_discount", "Discount"), ("p_bogo", "Buy One Get One")):
        n, bought = outcomes.get(offer, (0, 0))
        if 0 < bought < n:
            fit = models.fit_logistic(fm.filter(F.col("offer") == offer), "base", "conversion", models.penalty_for(n))
            scores[name] = models.logistic_score("base", fit)
        else:
            scores[name] = F.lit(None).cast("double")
    scored = fm.select("customer_id", *[p.alias(name) for name, p in scores.items()])
    return scored.select("*", (F.col("p_discount") - F.col("p_none")).alias("uplift_discount"),
                         (F.col("p_bogo") - F.col("p_none")).alias("uplift_bogo"))


def logistic_scores(spark: SparkSession, data_dir: str, split: DataFrame | None = None) -> DataFrame:
    """L2 logistic model (C = 1) on the full features of the training split, scoring the test split."""
    d = _with_split(spark, data_dir) if split is None else split
    train = d.filter(F.col("split") == "train")
    fit = models.fit_logistic(train, "full", "conversion", models.penalty_for(train.count()))
    return d.filter(F.col("split") == "test").select("customer_id", models.logistic_score("full", fit).alias("score"))


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the response model and the k = 4 segmenter on the training split as one
    pipeline, saves it to a new folder under the shared work root, reloads it and scores
    every customer with the reloaded copy."""
    d = _with_split(spark, data_dir)
    train = d.filter(F.col("split") == "train")
    dim = len(d.select("full").first()[0])
    pipe = models.deployable_pipeline("full", dim, "conversion", models.penalty_for(train.count()))
    fitted = pipe.fit(train.withColumn("conversion", F.col("conversion").cast("double")))
    loaded = models.save_and_reload(fitted, f"{fresh_dir(spark, 'saved-models')}/response")
    return models.pipeline_scores(loaded, d, ["customer_id", "split"])


def boosted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (depth 6, rate 0.08, up to 300 rounds) with early stopping on a
    seeded tenth of the training rows; scores the test split."""
    d = _with_split(spark, data_dir)
    train = d.filter(F.col("split") == "train").withColumn(
        "_val", key_uniform(42, "gbt-validation", "customer_id") < 0.1)
    model = models.fit_gbt(train, "full", "conversion", "_val")
    return models.gbt_scores(model, d.filter(F.col("split") == "test"), "full", ["customer_id"])


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine counterfactual scores per customer from the outcome model fitted without the
    customer's fold. The five fits' coefficients are applied in one projection."""
    clean = clean_customers(spark, data_dir)
    fm = checkpoint(_features(spark, data_dir).join(features.stratified_folds(clean), "customer_id"))
    expr = None
    for f in range(5):
        train = fm.filter(F.col("fold") != f)
        fit = models.fit_logistic(train, "outcome", "conversion", models.penalty_for(train.count()))
        arr = models.outcome_counterfactuals("base", fit)
        expr = F.when(F.col("fold") == f, arr) if expr is None else expr.when(F.col("fold") == f, arr)
    arms = F.array(*[F.struct(F.lit(i + 1).alias("i"), F.lit(o).alias("offer"), F.lit(c).alias("channel"))
                     for i, (o, c) in enumerate(TREATMENTS)])
    wide = fm.select("customer_id", expr.alias("p"))
    return wide.select("customer_id", "p", F.explode(arms).alias("a")).select(
        "customer_id", "a.offer", "a.channel", F.element_at("p", F.col("a.i")).alias("p"))


def dr_holdout(spark: SparkSession, data_dir: str, floor: float = 0.01, split: DataFrame | None = None) -> DataFrame:
    """Doubly robust treatment means: outcome and propensity models fitted on the training
    split, evaluated on the test split."""
    d = _with_split(spark, data_dir) if split is None else split
    train = d.filter(F.col("split") == "train")
    n = train.count()
    out_fit = models.fit_logistic(train, "outcome", "conversion", models.penalty_for(n))
    prop_fit = models.fit_multinomial(train, "base", "t", models.penalty_for(n), len(TREATMENTS))
    probs = models.softmax("base", prop_fit)
    test = d.filter(F.col("split") == "test").select(
        "treatment", "conversion", models.outcome_counterfactuals("base", out_fit).alias("mu"),
        F.element_at(probs, F.col("t") + 1).alias("propensity"))
    return causal.dr_means(test, floor=floor).select("treatment", "mu_model", "mu_dr", "support")


def pca_project(spark: SparkSession, data_dir: str, fm: DataFrame | None = None) -> DataFrame:
    return latent.pca_project(_features(spark, data_dir) if fm is None else fm, "full", 3)


def kmeans_segments(spark: SparkSession, data_dir: str, fm: DataFrame | None = None) -> DataFrame:
    return latent.kmeans_segments(_features(spark, data_dir) if fm is None else fm, "full", 4)


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the rule segments on the full feature vectors. Past spend is the continuous feature."""
    seg = segments.rule_segments(clean_customers(spark, data_dir)).select("customer_id", "segment")
    return latent.silhouette(_features(spark, data_dir).join(seg, "customer_id"), "full", "segment", continuous=1)


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means on the full feature vectors for k = 2 to 10; marks the first k with the best Euclidean silhouette."""
    return latent.choose_k(_features(spark, data_dir), "full", continuous=1)


def squared_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-Euclidean silhouette of the rule segments on the full feature vectors, over
    every segmented customer (the linear-time form of the segment quality check)."""
    seg = segments.rule_segments(clean_customers(spark, data_dir)).select("customer_id", "segment")
    return latent.squared_silhouette(_features(spark, data_dir).join(seg, "customer_id"), "full", "segment")


def choose_k_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means for k = 2..10 on the full feature vectors, each scored by the squared-
    Euclidean silhouette over every customer; marks the first best k."""
    return latent.choose_k_squared(_features(spark, data_dir), "full", 2, 10)


def neighbor_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D and 3-D layout of the customers' full feature vectors from their 30-nearest-
    neighbour graph, for looking at segments."""
    return neighbors.neighbor_embedding(_features(spark, data_dir), "full", "customer_id", k=30)


def _resp_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_customers(spark, data_dir)
    return scoring.score_with_weights(clean, weights_table(spark, data_dir), [PREVIOUS_MODEL]).select(
        "customer_id", "score")


def score_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.score_cohorts(_resp_scores(spark, data_dir))


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.cohort_profile(pilot.score_cohorts(_resp_scores(spark, data_dir)), clean_customers(spark, data_dir))


def cohort_offer_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.cohort_offer_rates(pilot.score_cohorts(_resp_scores(spark, data_dir)),
                                    clean_customers(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.score_deciles(_resp_scores(spark, data_dir))


def decile_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return pilot.decile_rate_gap(pilot.score_deciles(_resp_scores(spark, data_dir)), clean_customers(spark, data_dir))


def cohort_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = cohort_profile(spark, data_dir)
    return pilot.cohort_sample_size(prof)


def holdout_metrics(scored: DataFrame, model: str) -> DataFrame:
    """AUC, Brier, AP and top 5/10/20% rates of holdout scores (customer_id, conversion,
    score), as one row."""
    s = scored.withColumn("model", F.lit(model)).withColumnRenamed("customer_id", "score_id")
    board = evaluation.model_leaderboard(s, "conversion", "score", "model", "score_id")
    return board.select("model", "auc", "brier", "ap", "top5", "top10", "top20")


# ------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views) for the jobs above.
# ------------------------------------------------------------------------------------------

SCORE_DECILES_SQL = targeting.SCORED_SQL + """,
s AS (
  SELECT customer_id, p AS score FROM scores
  WHERE arm_offer = offer AND arm_channel = channel AND model_id = 'resp-2025.11' AND p IS NOT NULL),
edges AS (
  SELECT DISTINCT unnest(quantile_cont(score, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])) AS e
  FROM s)
SELECT customer_id, CAST(greatest(1, (SELECT count(*) FROM edges WHERE e < s.score)) AS INT) AS decile FROM s
"""
