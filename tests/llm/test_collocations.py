"""Mined phrases compared with plain counting, and quotient filters with exact counters."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from promoscope.llm import collocations
from promoscope.llm.collocations import mine_phrases
from promoscope.llm.quotient_filter import QuotientFilter


def by_counting(rows, least, top):
    """Every phrase counted, scored and ranked in plain Python."""
    out = []
    rows = [("und" if lang is None else lang, text) for lang, text in rows]
    langs = {lang for lang, _ in rows}
    for lang in langs:
        f, n = Counter(), 0
        for own, text in rows:
            if own != lang:
                continue
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), a, left, right, n, score))
        out += [(lang, i, p.decode(), *rest) for i, (_, _, p, *rest) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_rows(seed):
    """Made-up sentences of few words with odd spacing, marks and languages."""
    draw = random.Random(seed)
    words = ["red", "Fox", "the", "ÉTÉ", "new", "york", "city", "a b", "x", "hors", "d'oeuvre", "rare1", "rare2"]
    rows = [(None, None), ("en", ""), ("en", " . , \n"), ("", "the the the the")]
    for _ in range(120):
        text = "".join(draw.choice(["new york city", "hors d'oeuvre", *words]) + draw.choice([" ", " ", "\t", "  ", ". ", "\r\n", ","])
                       for _ in range(draw.randrange(1, 25)))
        rows.append((draw.choice(["en", "de", None, "und"]), text))
    return rows


@pytest.mark.parametrize(("common", "keys"), [(1 << 20, 4_000_000), (7, 50), (0, 4_000_000)])
def test_phrases_equal_plain_counting(spark, monkeypatch, common, keys):
    monkeypatch.setattr(collocations, "COMMON_WORDS", common)
    monkeypatch.setattr(collocations, "SHARD_KEYS", keys)
    monkeypatch.setattr(collocations, "TASK_KEYS", keys)
    rows = made_up_rows(common)
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = sorted(tuple(r) for r in mine_phrases(docs, least=5, top=12).collect())
    assert found == by_counting(rows, 5, 12) and len(found) > 20


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


@pytest.mark.parametrize("shard_bits", [0, 5, 13])
def test_filters_keep_every_key_and_count(shard_bits):
    draw = np.random.default_rng(shard_bits)
    loads = [np.concatenate([draw.integers(0, 2**63, 500), np.repeat(draw.integers(0, 9, 40), 30), [0] * 300]) for _ in range(3)]
    shards: dict = {}
    for load in loads:
        for shard, packed in QuotientFilter.of(load).shards(shard_bits):
            shards.setdefault(shard, []).append(QuotientFilter.unpacked(shard, packed, shard_bits))
    found = {}
    for filters in shards.values():
        found |= dict(zip(*(x.tolist() for x in QuotientFilter.merged(filters).at_least(1)), strict=True))
    assert found == Counter(np.concatenate(loads).tolist())
