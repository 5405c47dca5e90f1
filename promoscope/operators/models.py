"""Response, outcome and propensity models.

Features arrive as ``array<double>`` columns (see ``features.feature_matrix``). The
objectives of the logistic models are the ones the analyses state: mean log loss plus an
L2 penalty lam/2 ||w||^2 on the slopes, intercepts free, no internal standardisation.
They are fitted by distributed Newton steps (see ``newton``), and within a deployable
pipeline by MLlib with ``regParam = lam``, ``elasticNetParam = 0`` and
``standardization = False``. Trees and segmenters are MLlib's.

Fitted coefficients are model-sized; they are read back and applied as Spark column
expressions, so scoring under counterfactual treatments is a plain projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.labels import TREATMENT_LABELS, TREATMENTS, ZIP_LEVELS
from promoscope.operators import newton
from promoscope.session import checkpoint

TOL = 1e-12
MAX_ITER = 2000


def fit_logistic(df: DataFrame, features: str, label: str, reg: float, weight: str | None = None) -> dict:
    """Binary L2 logistic regression; returns {'intercept': b0, 'coef': np.ndarray}."""
    beta = newton.fit(df, features, label, float(reg), F.col(weight) if weight else F.lit(1.0))
    return {"intercept": float(beta[0]), "coef": beta[1:]}


def fit_multinomial(df: DataFrame, features: str, label: str, reg: float, n_classes: int) -> dict:
    """Multinomial L2 logistic regression over classes 0..n_classes-1; returns
    {'intercepts': (K,), 'coef': (K, d)}. The intercepts, free up to a common shift, have mean 0."""
    beta = newton.fit(df, features, label, float(reg), F.lit(1.0), n_classes).reshape(n_classes, -1)
    return {"intercepts": beta[:, 0] - beta[:, 0].mean(), "coef": beta[:, 1:]}


def linear_eta(features: str, intercept: float, coef) -> Column:
    eta = F.lit(float(intercept))
    for j, w in enumerate(coef):
        eta = eta + F.lit(float(w)) * F.element_at(F.col(features), j + 1)
    return eta


def sigmoid(eta: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def logistic_score(features: str, fit: dict) -> Column:
    return sigmoid(linear_eta(features, fit["intercept"], fit["coef"]))


def outcome_counterfactuals(base: str, fit: dict, n_base: int = 8) -> Column:
    """Array of the nine predictions of an outcome model fitted on base features plus
    one indicator per treatment (label order), one per treatment."""
    coef = fit["coef"]
    eta = linear_eta(base, fit["intercept"], coef[:n_base])
    return F.array(*[sigmoid(eta + F.lit(float(coef[n_base + t]))) for t in range(len(TREATMENT_LABELS))])


def outcome_weights(fit: dict, params: dict) -> list[tuple[str, float]]:
    """An outcome model as (term, weight) pairs over raw covariates, offer and channel, the
    form in which deployed models are stored. ``params`` holds the mean and standard
    deviation by which each numeric covariate was standardised for the fit."""
    coef = [float(c) for c in fit["coef"]]
    intercept = fit["intercept"]
    slopes = []
    for w, (name, (mean, sd)) in zip(coef, params.items()):
        slopes.append((name, w / sd))
        intercept -= w * mean / sd
    n = len(params)
    slopes += [(f"zip_code={level}", w) for level, w in zip(ZIP_LEVELS, coef[n:])]
    n += len(ZIP_LEVELS)
    slopes += [(f"offer={offer}*channel={channel}", w) for (offer, channel), w in zip(TREATMENTS, coef[n:])]
    return [("intercept", intercept), *slopes]


def softmax(base: str, fit: dict) -> Column:
    """Array of the class probabilities of a multinomial model."""
    etas = F.array(*[linear_eta(base, b, coef) for b, coef in zip(fit["intercepts"], fit["coef"], strict=True)])

    # Each stage names its input once: written out, the nine sums would repeat in every
    # probability, and Spark can't compile an expression that long.
    def once(value: Column, use) -> Column:
        return F.element_at(F.transform(F.array(value), use), 1)

    exps = once(etas, lambda e: F.transform(e, lambda x: F.exp(x - F.array_max(e))))
    return once(exps, lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))


def outcome_terms(n_base_names: list[str]) -> list[str]:
    return ["intercept", *n_base_names, *[f"treatment={t}" for t in TREATMENT_LABELS]]


BASE_TERM_NAMES = ["recency", "history", "used_discount", "used_bogo", "is_referral",
                   "zip_code=Rural", "zip_code=Surburban", "zip_code=Urban"]


@dataclass
class BoostedTrees:
    """Trees over binned features; ``bins`` puts the columns _f0, _f1, ... into their bins."""

    model: GBTClassificationModel
    bins: Bucketizer


def _binned(df: DataFrame, features: str, bins: Bucketizer) -> DataFrame:
    return bins.transform(df.withColumns({c: F.col(features)[j] for j, c in enumerate(bins.getInputCols())}))


def _quantile_bins(df: DataFrame, features: str, max_bins: int) -> Bucketizer:
    """At most ``max_bins`` bins for each feature, with about as many rows in each; few distinct values get one each."""
    dim = len(df.select(features).first()[0])
    shares = [i / (max_bins - 1) for i in range(max_bins)]
    edges = df.agg(*[F.percentile_approx(F.col(features)[j], shares, 10000).alias(f"_f{j}") for j in range(dim)]).first()
    return Bucketizer(inputCols=[f"_f{j}" for j in range(dim)], outputCols=[f"_b{j}" for j in range(dim)],
                      splitsArray=[[-math.inf, *sorted(set(e)), math.inf] for e in edges])


def fit_gbt(df: DataFrame, features: str, label: str, validation: str, max_depth: int = 6,
            step: float = 0.08, max_iter: int = 300, seed: int = 42, max_bins: int = 64) -> BoostedTrees:
    """Gradient-boosted trees on log loss with early stopping on a validation flag column.

    Trees only see the bins of the features, so rows that agree in all bins, label and flag
    count as one with their number as its weight. Every row takes part, while a round reads
    no more rows than there are combinations of bins."""
    bins = _quantile_bins(df, features, max_bins)
    gbt = GBTClassifier(featuresCol="_features", labelCol=label, weightCol="_weight", maxDepth=max_depth, stepSize=step,
                        maxIter=max_iter, lossType="logistic", validationIndicatorCol=validation,
                        validationTol=1e-4, seed=seed, maxBins=max_bins,
                        minWeightFractionPerNode=0.06, subsamplingRate=0.6)
    cells = _binned(df.select(features, F.col(label).cast("double").alias(label), F.col(validation).cast("boolean").alias(validation)), features, bins)
    cells = checkpoint(cells.groupBy(*bins.getOutputCols(), label, validation).agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    return BoostedTrees(gbt.fit(cells.withColumn("_features", array_to_vector(F.array(*bins.getOutputCols())))), bins)


def gbt_scores(trees: BoostedTrees, df: DataFrame, features: str, keep: list[str]) -> DataFrame:
    rows = _binned(df, features, trees.bins).withColumn("_features", array_to_vector(F.array(*trees.bins.getOutputCols())))
    return trees.model.transform(rows).select(*keep, vector_to_array("probability").getItem(1).alias("score"))


def penalty_for(n: int, c: float = 1.0) -> float:
    """regParam for the objective mean loss + ||w||^2 / (2 C n)."""
    return 1.0 / (c * n) if n > 0 else 0.0


def finite(x: float) -> bool:
    return x is not None and math.isfinite(x)


def deployable_pipeline(features: str, d: int, label: str, reg: float, k: int = 4, seed: int = 42) -> Pipeline:
    """A pipeline that can be saved and reloaded as one unit: the feature array is split
    into columns and assembled, then an L2 logistic response model (same objective as
    ``fit_logistic``) and a k-means segmenter are fitted on the same vectors.

    Every stage is a built-in MLlib stage, so ``PipelineModel.save`` / ``load`` restore it
    on any cluster without Python code."""
    cols = [f"_f{j}" for j in range(d)]
    expand = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CAST({features}[{j}] AS DOUBLE) AS {c}" for j, c in enumerate(cols)) + " FROM __THIS__")
    assemble = VectorAssembler(inputCols=cols, outputCol="_features", handleInvalid="error")
    lr = LogisticRegression(featuresCol="_features", labelCol=label, regParam=float(reg), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=MAX_ITER, tol=TOL,
                            family="binomial", predictionCol="_pred", rawPredictionCol="_raw",
                            probabilityCol="_prob")
    km = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=100, tol=1e-6)
    return Pipeline(stages=[expand, assemble, lr, km])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Writes a fitted pipeline to a new folder and reads it back, as a later job would."""
    model.write().save(path)
    return PipelineModel.load(path)


def pipeline_scores(model: PipelineModel, df: DataFrame, keys: list[str]) -> DataFrame:
    """Response probability and segment of every row from a fitted or reloaded pipeline."""
    out = model.transform(df)
    return out.select(*keys, vector_to_array("_prob").getItem(1).alias("score"),
                      F.col("segment").cast("int").alias("segment"))
