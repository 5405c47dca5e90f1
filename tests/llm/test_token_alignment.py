"""Token alignments compared with plain loops over the tokens' byte ranges."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from promoscope.llm import token_alignment
from promoscope.llm.token_alignment import Aligner, align_tokenizers, incidence, multiply, transposed

FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_loops(texts, a_file, b_file):
    """Every pair of tokens compared, text by text."""
    aligner = Aligner(open(a_file, "rb").read(), open(b_file, "rb").read())
    a_model = Tokenizer.from_file(a_file)
    a_model.encode_special_tokens = True
    found, counts = [], collections.Counter()
    for text in texts:
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = aligner.b.model.encode(text) if text else []
        ranges = []
        for ids, names in ((a, aligner.a.tokens), (b, aligner.b.tokens)):
            ends = [0]
            for i in ids:
                ends.append(ends[-1] + len(names[i]))
            ranges.append(list(zip(ids, ends[:-1], ends[1:], strict=True)))
        if any(b"".join(names[i] for i in ids) != f" {text}".encode() for ids, names in ((a, aligner.a.tokens), (b, aligner.b.tokens))):
            found.append(None)
            continue
        links = [(i, j) for i, s, e in ranges[0] for j, t, f in ranges[1] if s < f and t < e]
        counts.update(links)
        cuts = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = ["|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high) for side in ranges)
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if x is None else
            (x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]),
             hashlib.sha256(";".join(x[2]).encode()).hexdigest()) for x in found]


# Made-up texts with control characters, marker strings and characters outside the vocabularies.
ODD = ["one two  three\n\n\tfour", " lead", "tail  ", "<|endoftext|> and </s> <0x41>", "naïve 北京 \U0001f600\U0001f600 ok", "it's THE end.", "\x00\x07",
       "the the the the", "▁", "a▁b", "　wide space x", "1234567890 " * 40, "x" * 300, "long words " * 90 + "▁", "\r\n"]


@pytest.mark.parametrize("common", [0, 40, 1 << 20])
def test_alignment_equals_loops_over_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "PART_CHARS", 64)
    monkeypatch.setattr(token_alignment, "LOAD_CHARS", 200)
    files = tokenizer_files()
    rows = [(i, text, "x") for i, text in enumerate([*ODD, None, "", ODD[0]])] + [(None, "no key", "x"), (3, ODD[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    want = by_loops([text or "" for _, text, _ in rows], *files)
    want = [(key, *([0] * 6 + [""] if not text else row)) for (key, text, _), row in zip(rows, want, strict=True)]
    found = [(r["doc_id"], *(r[f] for f in FIELDS)) for r in align_tokenizers(docs, *files, common_pairs=common).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_files()).count() == 0


def test_product_equals_that_of_dense_matrices():
    draw = np.random.default_rng(3)
    ends = [np.cumsum(draw.integers(1, 5, 9)) for _ in range(2)]
    ends = [np.append(e[e < 12], 12) for e in ends]

    def dense(m):
        out = np.zeros((len(m.indptr) - 1, m.width), np.int64)
        out[m.rows(), m.indices] = m.data
        return out

    a, b = map(incidence, ends)
    assert (dense(multiply(a, transposed(b))) == dense(a) @ dense(b).T).all()


def test_tokens_of_one_group_are_linked():
    aligner = Aligner(*(open(f, "rb").read() for f in tokenizer_files()))
    a_ids, b_ids, _ = aligner.encode([" unbelievably misaligned tokenization"])
    found = aligner.align(a_ids, b_ids)
    pairs = found.group_links()
    assert set(zip(pairs.rows().tolist(), pairs.indices.tolist(), strict=True)) == {
        (i, j) for i, g in enumerate(found.a_group) for j, h in enumerate(found.b_group) if g == h}
