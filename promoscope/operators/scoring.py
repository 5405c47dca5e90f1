"""Scoring customers with deployed response models stored as coefficient tables.

A model is a handful of (term, weight) rows: ``intercept``, a raw base feature,
a ``name=level`` indicator, or an ``a*b`` product of two terms. The coefficients
are read once (a model has a few dozen terms) and compiled into one Spark column
expression, so scoring is a code-generated projection with no join and no UDF.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.functions.labels import TREATMENTS, treatment_label

BASE_FEATURES = ["recency", "history", "used_discount", "used_bogo", "zip_code", "is_referral"]


def model_terms(weights: DataFrame, model_id: str) -> list[tuple[str, float]]:
    """The (term, weight) pairs of one model, in term order."""
    rows = (weights.filter(F.col("model_id") == model_id).select("term", "weight")
                   .dropDuplicates(["term"]).orderBy("term").collect())
    if not rows:
        raise ValueError(f"no weights for model {model_id!r}")
    return [(r["term"], float(r["weight"])) for r in rows]


def model_ids(weights: DataFrame) -> list[str]:
    return [r[0] for r in weights.select("model_id").distinct().orderBy("model_id").collect()]


def term_value(term: str, col: Callable[[str], Column]) -> Column:
    """Value of one term for a row; null when an input it needs is null."""
    term = term.strip()
    if term == "intercept":
        return F.lit(1.0)
    if "*" in term:
        a, b = term.split("*", 1)
        return term_value(a, col) * term_value(b, col)
    if "=" in term:
        name, level = term.split("=", 1)
        c = col(name.strip())
        return F.when(c.isNull(), F.lit(None).cast("double")) \
                .otherwise(F.when(c == F.lit(level.strip()), 1.0).otherwise(0.0))
    return col(term).cast("double")


def linear_score(terms: list[tuple[str, float]], col: Callable[[str], Column] = F.col) -> Column:
    """Logistic probability 1 / (1 + exp(-sum weight x term)); null if any term is null."""
    eta = None
    for term, w in terms:
        part = F.lit(w) * term_value(term, col)
        eta = part if eta is None else eta + part
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


def row_scores(terms: list[tuple[str, float]], values: dict[str, np.ndarray]) -> np.ndarray:
    """``linear_score`` of rows held as one array per column, none of them null."""
    known: dict[str, np.ndarray | float] = {"intercept": 1.0}

    def value(term: str):
        term = term.strip()
        if term not in known:
            if "*" in term:
                a, b = term.split("*", 1)
                known[term] = value(a) * value(b)
            elif "=" in term:
                name, level = term.split("=", 1)
                column, level = values[name.strip()], level.strip()
                known[term] = (column == (level if column.dtype == object else float(level))).astype(float)
            else:
                known[term] = values[term].astype(float)
        return known[term]

    eta = np.zeros(len(next(iter(values.values()))))
    for term, weight in terms:
        eta += weight * value(term)
    return 1.0 / (1.0 + np.exp(-eta))


def score_with_weights(clean: DataFrame, weights: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Every customer scored by each model at the observed offer and channel, in one scan."""
    models = models or model_ids(weights)
    per_model = F.array(*[F.struct(F.lit(m).alias("model_id"),
                                   linear_score(model_terms(weights, m)).alias("score")) for m in models])
    return clean.select("customer_id", F.explode(per_model).alias("s")).select(
        "customer_id", "s.model_id", "s.score")


def counterfactual_columns(terms: list[tuple[str, float]]) -> list[Column]:
    """The score under each of the nine treatments, in ascending label order."""
    out = []
    for offer, channel in TREATMENTS:
        fixed = {"offer": F.lit(offer), "channel": F.lit(channel)}
        out.append(linear_score(terms, lambda name, f=fixed: f.get(name, F.col(name))))
    return out


def term_inputs(terms: list[tuple[str, float]]) -> set[str]:
    """The input columns a model's terms read."""
    names = set()
    for term, _ in terms:
        for part in term.split("*"):
            part = part.strip()
            if part != "intercept":
                names.add(part.split("=", 1)[0].strip())
    return names


def inputs_complete(terms: list[tuple[str, float]], fixed=("offer", "channel")) -> Column:
    """True when every input the model reads (other than ``fixed`` ones) is present, that is
    when its counterfactual scores are all non-null."""
    cond = F.lit(True)
    for name in sorted(term_inputs(terms) - set(fixed)):
        cond = cond & F.col(name).isNotNull()
    return cond


def counterfactual_wide(clean: DataFrame, weights: DataFrame, model_id: str = "resp-2026.02",
                        keep: tuple[str, ...] = ("history", "offer", "channel")) -> DataFrame:
    """One row per customer with ``p`` = array of the nine counterfactual scores and
    ``_complete``, true when none of them is null."""
    terms = model_terms(weights, model_id)
    return clean.select("customer_id", *keep, F.array(*counterfactual_columns(terms)).alias("p"),
                        inputs_complete(terms).alias("_complete"))


def counterfactual_scores(clean: DataFrame, weights: DataFrame, model_id: str = "resp-2026.02") -> DataFrame:
    """Each customer's predicted conversion under all nine treatments, observed one flagged."""
    wide = counterfactual_wide(clean, weights, model_id)
    arms = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(o).alias("offer"), F.lit(c).alias("channel"))
                     for i, (o, c) in enumerate(TREATMENTS)])
    long = wide.select("customer_id", F.col("offer").alias("_obs_offer"), F.col("channel").alias("_obs_channel"),
                       "p", F.explode(arms).alias("t"))
    return long.select(
        "customer_id", F.col("t.offer").alias("offer"), F.col("t.channel").alias("channel"),
        F.element_at("p", F.col("t.i") + 1).alias("p"),
        ((F.col("_obs_offer") == F.col("t.offer")) & (F.col("_obs_channel") == F.col("t.channel"))).alias("observed"))


def scored_treatment_label() -> Column:
    return treatment_label()
