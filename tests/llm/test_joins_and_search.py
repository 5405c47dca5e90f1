"""Joins, searches, filters and shards compared with plain Python over small rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from promoscope.llm import bloom, components, metric_tree, ngram_join, sharding, source_mix, url_filter


def groups_by_pairs(rows, length, num, den):
    """Every pair of rows compared: {doc_id: (set size, smallest linked doc_id)}."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    group = {k: k for k in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and den * shared >= num * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited_texts(seed: int) -> list[tuple[int, str | None]]:
    """Made-up texts of 1 to 90 words in groups that differ by a few words, and odd ones."""
    draw = random.Random(seed)
    rows: list = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "one\u00a0two")]
    for _ in range(30):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 8, 12, 16, 30, 90]))]
        for _ in range(draw.randrange(2, 9)):
            words = list(base)
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = f"x{draw.randrange(99)}"
            rows.append((len(rows), " ".join(words + ["end"] * draw.randrange(2))))
    return rows


@pytest.mark.parametrize(("length", "num", "block"), [(4, 85, 600_000), (1, 80, 500)])
def test_near_copies_equal_all_pairs(spark, monkeypatch, length, num, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = edited_texts(num)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: (r[1], r[2]) for r in ngram_join.jaccard_groups(docs, length, num, 100).collect()}
    assert found == groups_by_pairs(rows, length, num, 100)


def test_near_copies_of_texts_that_share_an_id(spark):
    one, other = ([f"{name}{j}" for j in range(60)] for name in "ab")
    rows = [(3, one), (3, other), (5, [*one[:-1], "x"]), (6, [*other[:-1], "y"]), (7, [f"c{j}" for j in range(60)])]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id long, text string")
    found = sorted((r["doc_id"], r["component_id"]) for r in ngram_join.jaccard_groups(docs).collect())
    assert found == [(3, 3), (3, 3), (5, 3), (6, 3), (7, 7)]


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g", "x"), (2, "A b c d e f g", "y"), (2, "A b c d e f g", "y"), (3, None, "z"), (4, "", None), (5, "other words here", "x"),
            (5, "other words here", "x")]
    kept = ngram_join.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, stays string"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]
    assert kept.columns == ["doc_id", "text", "stays"]
    assert ngram_join.drop_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(tuple(r) for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_bloom_filter_never_misses_a_key(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) as h")
    built = bloom.build_bloom(keys, "h")
    listed = spark.range(20000).where(bloom.might_contain(spark, built, F.xxhash64("id")))
    ids = {r[0] for r in listed.collect()}
    assert set(range(5000)) <= ids and len(ids) < 5300


def test_nearest_vectors_equal_a_full_scan(spark):
    draw = np.random.default_rng(5)
    vectors = np.vstack([draw.integers(-900, 900, (700, 6)), np.tile([5, 5, 5, 5, 5, 5], (40, 1))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (None, [1.0] * 6)]
    usable = metric_tree.usable_vectors(spark.createDataFrame(rows + rows[:3] + odd, "key long, v array<double>"), "key", "v")
    whole = usable.select("vec_id", metric_tree.scale_to_integers("vector", 1).alias("vector"))
    found = metric_tree.search_index(metric_tree.build_index(whole), whole.where("vec_id % 50 = 0"), 10).collect()
    for query in range(0, 740, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(740), -scores)) if i != query][:10]
        assert [(r["vec_id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query] == [(i, scores[i]) for i in best]


def test_url_rules_cover_subdomains_and_the_longest_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block")], "host string, path string, verdict string")
    cases = {"http://WWW.A.com/x/1?q": ("a.com/x/", "block"), "http://a.com/X/": ("com/", "allow"), "http://ba.com/x/": ("com/", "allow"),
             "http://a.com": (None, "unknown"), "no url": (None, "unknown"), None: (None, "unknown"), "x://a.com:80/x/": (None, "unknown"), "": (None, "unknown")}
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, verdict string")
    found = url_filter.judge_urls(pages, rules, default="unknown").collect()
    assert len(found) == 2 * len(cases) and all((r["rule"], r["verdict"]) == cases[r["url"]] for r in found)
    assert url_filter.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(cases)


def test_shards_balance_bytes_and_keep_equal_texts_together(spark):
    rows = [(i, "t" * (i % 37)) for i in range(600)] + [(i, None) for i in range(600, 620)] + [(700, "long " * 50)] * 3
    placed = sharding.with_slots(sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4), "doc_id").toPandas()
    assert len(placed) == len(rows) and placed.groupby("text", dropna=False)["shard"].nunique().max() == 1
    loads = placed.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 40
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longest_first_uses_the_least_loaded_shard():
    assert longest({"a": 7, "b": 6, "c": 5, "d": 4}) == {"a": 0, "b": 1, "c": 1, "d": 0}


def longest(sizes):
    return sharding.longest_first(list(sizes.items()), 2)


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, f"s{i % 3}" if i % 3 else None, "word " * (1 + i * 7 % 90)) for i in range(900)] + [(1000, "s1", None), (1001, "s9", "")]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, source string, text string")
    first, again = (source_mix.copies(docs).toPandas().sort_values("doc_id").reset_index(drop=True) for _ in range(2))
    assert first.equals(again) and first["copies"].between(0, 2).all()
    taken = (first["copies"] * first["size"] * first["n_rows"]).groupby(first["source"], dropna=False).sum()
    target = first.groupby("source", dropna=False)["target"].first()
    assert (abs(taken - target) <= 10).all()
    size = first.groupby("source", dropna=False)["source_size"].first()
    assert target.sum() == pytest.approx(1.5 * size.sum()) and (target <= 2 * size + 1e-6).all()
    assert source_mix.mix_documents(docs).count() == (first["copies"] * first["n_rows"]).sum()


def test_rounding_keeps_each_documents_expected_share():
    size, part = np.array([50.0, 20.0, 9.0, 4.0, 1.0]), np.full(5, 0.3)
    draws = np.random.default_rng(1).random((20_000, 5))
    settled = [source_mix.settle_parts(size, part, u)[0] for u in draws]
    assert abs(np.mean(settled, axis=0) - 0.3).max() < 0.02
    assert abs(np.array(settled) @ size - 0.3 * size.sum()).max() < 1.0
