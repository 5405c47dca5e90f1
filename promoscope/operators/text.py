"""Text features of the customers' row texts: TF-IDF over a bounded vocabulary and an
uncentred truncated SVD (latent semantic components)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.operators import newton

TOKEN_PATTERN = r"\b\w\w+\b"
ROWS_AT_ONCE = 2048


def terms(texts: DataFrame, key: str = "customer_id", text: str = "text") -> DataFrame:
    """Each row's unigrams and bigrams as one array, repeats kept: lower-cased runs of two or
    more word characters, and adjacent token pairs joined by one space."""
    toks = F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), F.lit(0))
    t = texts.select(key, toks.alias("_t"))
    n = F.greatest(F.size("_t") - 1, F.lit(0))
    bigrams = F.zip_with(F.slice("_t", 1, n), F.slice("_t", 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return t.select(key, F.concat("_t", bigrams).alias("terms"))


@dataclass
class TextVectors:
    """TF-IDF vectors of ``n_rows`` texts: ``rows`` has each text's key, the places of its terms in
    ``vocabulary`` (``idx``) and their weights (``val``)."""

    rows: DataFrame
    vocabulary: list[str]
    n_rows: int


def tfidf_vectors(texts: DataFrame, max_terms: int = 400, min_df: int = 3, key: str = "customer_id") -> TextVectors:
    """TF-IDF weights: raw counts times ln((1 + n) / (1 + df)) + 1, rows scaled to unit
    length, over the ``max_terms`` most frequent terms found in at least ``min_df`` rows
    (ties by ascending term). ``texts`` has one row per key.

    A text's vector is made where the row lies; only the counts of terms are exchanged."""
    n, found = texts.count(), terms(texts, key)
    each = found.select("terms", F.posexplode("terms").alias("_at", "term"))
    first = (F.array_position("terms", F.col("term")) == F.col("_at") + 1).cast("long")
    vocab = (each.select("term", first.alias("_first")).groupBy("term")
                 .agg(F.sum("_first").alias("df"), F.count(F.lit(1)).alias("total"))
                 .filter(F.col("df") >= min_df)
                 .orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_terms)
                 .withColumn("idf", F.log((1.0 + n) / (1.0 + F.col("df"))) + 1.0).select("term", "idf").collect())
    vocab = sorted((r["term"], r["idf"]) for r in vocab)
    names, idf = [t for t, _ in vocab], np.array([w for _, w in vocab])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(names, pa.string())
        for batch in batches:
            lists = batch.column("terms")
            place = pc.fill_null(pc.index_in(lists.flatten(), value_set=known), -1).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            cells, counts = np.unique((row * len(names) + place)[place >= 0], return_counts=True)
            row, place = np.divmod(cells, max(len(names), 1))
            raw = counts * idf[place]
            weight = raw / np.sqrt(np.bincount(row, raw * raw, len(lists)))[row]
            ends = pa.array(np.searchsorted(row, np.arange(len(lists) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.ListArray.from_arrays(ends, pa.array(place, pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(weight, pa.float64()))], names=[key, "idx", "val"])

    kind = texts.schema[key].dataType.simpleString()
    rows = found.mapInArrow(weighed, f"`{key}` {kind}, idx array<int>, val array<double>")
    return TextVectors(rows, names, n)


def tfidf(texts: DataFrame, max_terms: int = 400, min_df: int = 3, key: str = "customer_id") -> DataFrame:
    """``tfidf_vectors`` as one row per key and term."""
    vectors = tfidf_vectors(texts, max_terms, min_df, key)
    names = F.array(*[F.lit(t) for t in vectors.vocabulary]).cast("array<string>")
    long = vectors.rows.select(key, F.explode(F.arrays_zip("idx", "val")).alias("_e"))
    return long.select(key, F.element_at(names, F.col("_e.idx") + 1).alias("term"), F.col("_e.val").alias("weight"))


def _dense(idx: pd.Series, val: pd.Series, d: int) -> np.ndarray:
    """Sparse vectors as the rows of a matrix of ``d`` columns."""
    out = np.zeros((len(idx), d))
    if len(idx):
        out[np.repeat(np.arange(len(idx)), [len(i) for i in idx]), np.concatenate(idx.to_list()).astype(int)] = np.concatenate(val.to_list())
    return out


def gram_matrix(vectors: TextVectors) -> tuple[np.ndarray, np.ndarray]:
    """X'X of the vectors (d x d, d the vocabulary size) and their sum. Each task multiplies
    blocks of its rows with NumPy and Spark adds the partial matrices, so only the
    final one reaches the driver."""
    d = len(vectors.vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = np.zeros((d + 1, d))
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[i:i + ROWS_AT_ONCE]
                x = _dense(part["idx"], part["val"], d)
                g[:d] += x.T @ x
                g[d] += x.sum(axis=0)
        yield pd.DataFrame({"replicate": np.arange(d + 1, dtype="int32"), "v": list(g)})

    summed = newton.added_up(vectors.rows.select("idx", "val").mapInPandas(run, "replicate int, v array<double>"))
    g = np.stack([summed[i] for i in range(d + 1)]) if summed else np.zeros((d + 1, d))
    return g[:d], g[d]


def lsi_coordinates(vectors: TextVectors, k_max: int = 24, key: str = "customer_id") -> tuple[DataFrame, np.ndarray]:
    """Each text's coordinates (an array ``lsi``) on the leading singular directions of the
    (uncentred) TF-IDF matrix, and each component's share of the total TF-IDF variance.
    Texts without a term of the vocabulary are left out.

    k = min(k_max, max(2, terms - 1), max(2, rows - 1)). The right singular vectors are the
    eigenvectors of X'X, from which the variances follow too."""
    d, n = len(vectors.vocabulary), vectors.n_rows
    k = min(k_max, max(2, d - 1), max(2, n - 1), d)
    g, total = gram_matrix(vectors)
    vals, vecs = np.linalg.eigh(g)
    vecs = vecs[:, np.argsort(vals)[::-1][:k]]
    spread = np.sum(np.diag(g) / n - (total / n) ** 2) if n else 0.0
    var = np.einsum("ic,ij,jc->c", vecs, g, vecs, optimize=True) / max(n, 1) - (total @ vecs / max(n, 1)) ** 2

    @F.pandas_udf("array<double>")
    def project(idx: pd.Series, val: pd.Series) -> pd.Series:
        return pd.Series(list(_dense(idx, val, d) @ vecs))

    rows = vectors.rows.filter(F.size("idx") > 0).select(key, project("idx", "val").alias("lsi"))
    return rows, var / spread if spread else np.full(k, np.nan)


def lsi_project(vectors: TextVectors, k_max: int = 24, key: str = "customer_id") -> DataFrame:
    """``lsi_coordinates`` as one row per key and component (from 1), with the component's share of variance."""
    rows, explained = lsi_coordinates(vectors, k_max, key)
    shares = F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>")
    return rows.select(key, F.posexplode("lsi").alias("_c", "value")).select(
        key, (F.col("_c") + 1).alias("component"), "value", F.element_at(shares, F.col("_c") + 1).alias("explained"))
