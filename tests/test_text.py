"""TF-IDF weights and latent components of row texts against plain recomputation."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from promoscope.operators import text

TEXTS = ["Red shoes size 42 red shoes", "red hat", "blue shoes size 42", "Blue hat, red hat", "", None, "one a b"]


def _texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "customer_id long, text string").coalesce(1)


def _weights(min_df: int) -> dict:
    counts = []
    for t in TEXTS:
        tokens = re.findall(r"\b\w\w+\b", (t or "").lower())
        counts.append(Counter(tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]))
    df = Counter(t for c in counts for t in c)
    out = {}
    for i, c in enumerate(counts):
        raw = {t: n * (math.log((1 + len(TEXTS)) / (1 + df[t])) + 1) for t, n in c.items() if df[t] >= min_df}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        out |= {(i, t): w / norm for t, w in raw.items()}
    return out


def test_tfidf_weighs_each_text_without_exchanging_rows(spark):
    found = text.tfidf(_texts(spark), min_df=2)
    got, want = {(r["customer_id"], r["term"]): r["weight"] for r in found.collect()}, _weights(2)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_lsi_project_equals_a_singular_value_decomposition(spark):
    found = text.lsi_project(text.tfidf_vectors(_texts(spark), min_df=2), k_max=3)
    weights = _weights(2)
    names, x = sorted({t for _, t in weights}), np.zeros((len(TEXTS), len({t for _, t in weights})))
    for (i, t), w in weights.items():
        x[i, names.index(t)] = w
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    want = u[:, :3] * s[:3]
    share = want.var(axis=0) / x.var(axis=0).sum()
    got = np.zeros((len(TEXTS), 3))
    for r in found.collect():
        got[r["customer_id"], r["component"] - 1] = r["value"]
        assert abs(r["explained"] - share[r["component"] - 1]) < 1e-9
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9)
    assert {r["customer_id"] for r in found.collect()} == {i for i, _ in weights}


def test_coordinates_lie_in_one_row_per_text(spark):
    rows, explained = text.lsi_coordinates(text.tfidf_vectors(_texts(spark), min_df=2), k_max=3)
    found = rows.collect()
    assert len(explained) == 3 and all(len(r["lsi"]) == 3 for r in found)
    assert len(found) == len({i for i, _ in _weights(2)})
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
