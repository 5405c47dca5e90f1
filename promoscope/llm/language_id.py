"""Language of texts by multinomial naive Bayes over hashed character n-grams.

The counts come from a bounded sample of labelled rows; the matrix of log probabilities
(languages x buckets) is broadcast, and each text's n-grams are looked up in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
SAMPLE_ROWS = 20_000


def gram_buckets(text: str) -> np.ndarray:
    """Buckets of all 2-, 3- and 4-grams of the lower-cased text's UTF-8 bytes, with a space at each end."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    out, gram = [], codes
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint32(257) + codes[n - 1:] if len(gram) > 1 else gram[:0]
        mixed = gram * np.uint32(2654435761)
        out.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
    return np.concatenate(out)


@dataclass
class LanguageModel:
    """Known languages, their log priors and the log probability of each bucket (buckets x languages)."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its posterior probability."""
        total = self.prior + self.weights[gram_buckets(text)].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(odds.max() / odds.sum())


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from ``labelled`` (doc_id, text, lang); rows with a null text or lang take no part.

    With more than ``sample_rows`` rows, a hash of doc_id picks about that many of them.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    rows = labelled.count()
    if rows > sample_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(rows)) < F.lit(sample_rows))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                counts[lang] += np.bincount(gram_buckets(text), minlength=BUCKETS)
                docs[lang] = docs.get(lang, 0) + 1
        for lang, sums in counts.items():
            used = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1), "n": np.append(sums[used], docs[lang])})

    sums = (labelled.where("text is not null").select("lang", "text").mapInPandas(count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(set(sums["lang"]))
    table = np.ones((BUCKETS, len(languages)))
    docs = np.ones(len(languages))
    for i, lang in enumerate(languages):
        own = sums[sums["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        table[grams["bucket"], i] += grams["n"]
        docs[i] = own.loc[own["bucket"] < 0, "n"].sum()
    return LanguageModel(languages, np.log(docs / docs.sum()), np.log(table / table.sum(axis=0)).astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; ``und`` and 0 if the text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) if t is not None else ("und", 0.0) for t in texts], columns=["lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    if not model.languages:
        lettered = F.lit(None).cast("string")
    return docs.drop("lang_pred", "score").withColumn("_language", predict(lettered)).select("*", "_language.*").drop("_language")
