"""Removed repeats compared with a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from promoscope.llm import repeated_passages
from promoscope.llm.repeated_passages import remove_repeats
from promoscope.llm.suffix_automaton import SuffixAutomaton


def by_search(rows, length):
    """{doc_id: (words, removed words, kept text)} from the first place of every window."""
    split = {key: re.findall(r"[^\x20\x09-\x0D]+", text or "") for key, text in rows}
    seen, out = set(), {}
    for key in sorted(split, key=lambda k: (k is None, k)):
        words, gone = split[key], set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone |= set(range(i, i + length))
            seen.add(window)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_texts(seed):
    """Made-up texts with copied stretches, edits, loops and one frequent opening with many endings."""
    draw = random.Random(seed)
    word = lambda: f"w{draw.randrange(3000)}"
    texts = [[word() for _ in range(draw.randrange(5, 200))] for _ in range(40)]
    opening = [word() for _ in range(19)]
    for _ in range(160):
        text = []
        for _ in range(draw.randrange(1, 4)):
            source = draw.choice(texts)
            start = draw.randrange(len(source))
            text += source[start:start + draw.randrange(10, 90)] + [word() for _ in range(draw.randrange(6))]
        if draw.random() < 0.3:
            text = [*opening, draw.choice(["a", "b", word()]), *text]
        texts.append(text)
    texts += [["x"] * 90, ["x", "y"] * 50, ["x"] * 19, ["x"] * 20, texts[0], texts[0]]
    order = draw.sample(range(1000), len(texts))
    return [(i, "  ".join(t) + "\n") for i, t in zip(order, texts, strict=True)] + [(2000, None), (2001, ""), (2002, " \t"), (None, " ".join(texts[1]))]


@pytest.mark.parametrize(("reference", "streamed"), [(100_000, 1_000_000), (300, 200)])
def test_removed_words_equal_a_plain_search(spark, monkeypatch, reference, streamed):
    monkeypatch.setattr(repeated_passages, "REFERENCE_WORDS", reference)
    monkeypatch.setattr(repeated_passages, "STREAMED_WORDS", streamed)
    rows = made_up_texts(reference)
    docs = spark.createDataFrame([(k, t, k) for k, t in rows], "doc_id long, text string, place long")
    found = remove_repeats(docs)
    assert found.columns == ["doc_id", "place", "n_words", "n_removed", "text"]
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found.collect()} == by_search(rows, 20)


def test_repeated_rows_and_ids(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(1, one), (1, one), (2, other), (2, f"{other} end"), (3, one)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted((r["doc_id"], r["n_removed"]) for r in found)
    assert removed[:2] == [(1, 0), (1, 0)] and removed[4] == (3, 30)
    assert sorted(n for _, n in removed[2:4]) == [0, 30]


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_automaton_knows_where_every_run_first_ends():
    draw = random.Random(5)
    passages = [(doc, 10, [draw.choice([b"a", b"b", b"c"]) for _ in range(30)]) for doc in range(6)]
    automaton = SuffixAutomaton(passages)
    words = [draw.choice([b"a", b"b", b"c"]) for _ in range(400)]
    want = [next(((doc, start + j + 3) for doc, start, p in passages for j in range(27) if p[j:j + 4] == words[i:i + 4]), None)
            for i in range(397)]
    assert list(automaton.first_ends(words, 4)) == want
