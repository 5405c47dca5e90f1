"""Text-model jobs over the customers' row texts: TF-IDF, latent semantic components, and
the ablation that adds those components to the response model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promoscope.operators import features, models, text
from promoscope.plans.inputs import clean_customers
from promoscope.plans.modeling import _with_split, holdout_metrics
from promoscope.session import checkpoint, stored


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.row_text(clean_customers(spark, data_dir))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.tfidf(_texts(spark, data_dir))


def _vectors(spark: SparkSession, data_dir: str) -> text.TextVectors:
    """The customers' TF-IDF vectors, stored, since they are read more than once."""
    vectors = text.tfidf_vectors(_texts(spark, data_dir))
    return replace(vectors, rows=stored(vectors.rows, "text-vectors"))


def lsi_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.lsi_project(_vectors(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC, Brier, AP and top 5/10/20% rates of the full-feature logistic model
    (C = 1) against the same model with the text components added (C = 0.5)."""
    d = _with_split(spark, data_dir)
    comp, explained = text.lsi_coordinates(_vectors(spark, data_dir))
    zeros = F.array(*[F.lit(0.0)] * len(explained)).cast("array<double>")
    d = checkpoint(d.join(comp, "customer_id", "left")
                    .withColumn("full_lsi", F.concat("full", F.coalesce("lsi", zeros))))
    train = d.filter(F.col("split") == "train")
    test = d.filter(F.col("split") == "test")
    n = train.count()
    out = None
    for name, feats, c in (("full", "full", 1.0), ("full_lsi", "full_lsi", 0.5)):
        fit = models.fit_logistic(train, feats, "conversion", models.penalty_for(n, c))
        scored = test.select("customer_id", "conversion", models.logistic_score(feats, fit).alias("score"))
        m = holdout_metrics(scored, name)
        out = m if out is None else out.unionByName(m)
    return out
