"""Alignment of two tokenizers' tokens over the same text, from token-byte incidence matrices.

Each tokenizer's tokens cover runs of the text's bytes. As a sparse matrix A has one row per
token and one column per byte; the product A·Bᵀ, built row by row as Gustavson's algorithm
does, links every pair of tokens that share bytes and says how many. Byte offsets at which
tokens of both end cut them into groups, and the product of the two token-group matrices
links the tokens that share a group.

A text is encoded in parts that begin with a space after a non-space. Neither tokenizer
joins characters across such a place, so the tokens are those of the whole text and a text
of any length needs memory for one part at a time.

Texts that are null or empty, or whose tokens of either kind do not spell the text, have no
tokens. Repeated rows keep one output row each, and a null doc_id stays null.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.commonest import commonest
from promoscope.session import stored

PART_CHARS = 16_384
LOAD_CHARS = 262_144
COMMON_PAIRS = 1 << 20
SPACE = "▁"
CUT = re.compile(r"(?<=\S) ")


class Csr(NamedTuple):
    """A sparse matrix by rows: row i has the columns ``indices[indptr[i]:indptr[i + 1]]``."""

    indptr: np.ndarray
    indices: np.ndarray
    data: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.indptr) - 1), np.diff(self.indptr))


def incidence(ends: np.ndarray) -> Csr:
    """Tokens by bytes, for tokens that end at these offsets and leave no gap."""
    size = int(ends[-1]) if len(ends) else 0
    return Csr(np.concatenate([[0], ends]), np.arange(size), np.ones(size, np.int64), size)


def memberships(groups: np.ndarray, n_groups: int) -> Csr:
    """Tokens by groups, one entry a token."""
    return Csr(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), n_groups)


def transposed(matrix: Csr) -> Csr:
    order = np.argsort(matrix.indices, kind="stable")
    indptr = np.searchsorted(matrix.indices[order], np.arange(matrix.width + 1))
    return Csr(indptr, matrix.rows()[order], matrix.data[order], len(matrix.indptr) - 1)


def multiply(left: Csr, right: Csr) -> Csr:
    """left · right: row i is the sum of the rows of ``right`` that row i of ``left`` names."""
    lengths = np.diff(right.indptr)[left.indices]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    entry = np.arange(total) + np.repeat(right.indptr[left.indices] - ends + lengths, lengths)
    places = np.repeat(left.rows(), lengths) * right.width + right.indices[entry]
    values = np.repeat(left.data, lengths) * right.data[entry]
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.diff(places, prepend=-1))
    data = np.add.reduceat(values[order], first) if total else values
    rows, columns = np.divmod(places[first], max(right.width, 1))
    return Csr(np.searchsorted(rows, np.arange(len(left.indptr))), columns, data, right.width)


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from the contents of its JSON file; special tokens are plain text.

    The file lists its merges in the order of the ids they make, so the ids alone say which
    merge comes first, and the ranked encoder gives the same tokens in a quarter of the time.
    """

    # How such files split a text before merging: English endings, then words, numbers, marks and white space.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, contents: bytes):
        from tiktoken import Encoding

        file = json.loads(contents)
        # Printable Latin-1 characters stand for their own byte, characters from 256 on for the other bytes in order.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in own]
        byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["id"] for token in file["added_tokens"]}
        ids = {bytes(map(byte.get, name)): i for name, i in file["model"]["vocab"].items() if i not in special}
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in file["model"]["merges"]]
        made = [ids[bytes(map(byte.get, a + b))] for a, b in merges]
        if made != sorted(made):
            raise ValueError("the merges of this tokenizer are not in the order of their ids")
        self.model = Encoding("byte-level", pat_str=self.SPLIT, mergeable_ranks=ids, special_tokens={})
        self.tokens = [b""] * (max(ids.values()) + 1)
        for name, i in ids.items():
            self.tokens[i] = name

    def encode(self, parts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(part) for part in parts]


class PieceTokenizer:
    """A sentence-piece tokenizer from the contents of its model file. It adds the leading space itself."""

    def __init__(self, contents: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=contents)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace(SPACE, " ").encode()
                       for i, name in enumerate(names)]
        self.joins_words = any(SPACE in name.lstrip(SPACE) for name in names)

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self.model.encode([part[1:] for part in parts], num_threads=1)


class Alignment(NamedTuple):
    """Tokens of a run of parts, their links and groups. ``a_part`` and ``b_part`` give each token's part."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_part: np.ndarray
    b_part: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    links: Csr

    def group_links(self) -> Csr:
        """Every pair of tokens that share a group."""
        n_groups = int(self.a_group[-1]) + 1 if len(self.a_group) else 0
        return multiply(memberships(self.a_group, n_groups), transposed(memberships(self.b_group, n_groups)))


class Aligner:
    """Encodes with both tokenizers and aligns the tokens."""

    def __init__(self, a_contents: bytes, b_contents: bytes):
        self.a, self.b = ByteLevelTokenizer(a_contents), PieceTokenizer(b_contents)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in (self.a, self.b)]
        # Each id in decimal, followed by the mark that comes after it.
        self.named = [f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, self.sizes)))]

    def parts(self, text: str) -> list[str]:
        """The text with a space before it, cut where neither tokenizer joins characters."""
        text, parts, start = f" {text}", [], 0
        while len(text) - start > PART_CHARS and not self.b.joins_words and (cut := CUT.search(text, start + PART_CHARS)):
            parts.append(text[start:cut.start()])
            start = cut.start()
        return [*parts, text[start:]]

    def encode(self, parts: list[str]) -> tuple[list[list[int]], list[list[int]], list[bool]]:
        """Ids of both tokenizers for each part, and whether both spell it."""
        a_ids, b_ids = self.a.encode(parts), self.b.encode(parts)
        spelt = [b"".join(map(self.a.tokens.__getitem__, a)) == part == b"".join(map(self.b.tokens.__getitem__, b))
                 for a, b, part in zip(a_ids, b_ids, (p.encode() for p in parts), strict=True)]
        return a_ids, b_ids, spelt

    def align(self, a_ids: list[list[int]], b_ids: list[list[int]]) -> Alignment:
        """Aligns the tokens of parts that both tokenizers spell."""
        ids = [np.fromiter(chain.from_iterable(side), np.int64) for side in (a_ids, b_ids)]
        part = [np.repeat(np.arange(len(side)), [len(p) for p in side]) for side in (a_ids, b_ids)]
        a_ends, b_ends = (np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids, strict=True))
        cuts = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        return Alignment(*ids, *part, np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends),
                         multiply(incidence(a_ends), transposed(incidence(b_ends))))

    def written_groups(self, found: Alignment) -> tuple[list[str], np.ndarray]:
        """The groups of each part as pieces of ``a1,a2|b1;a3|b2;`` in order, and where each part's pieces begin."""
        vocabulary = len(self.named) // 3
        a_last = np.diff(found.a_group, append=-1) != 0
        b_last = np.diff(found.b_group, append=-1) != 0
        names = np.concatenate([found.a_ids + vocabulary * a_last, found.b_ids + 2 * vocabulary * b_last])
        order = np.argsort(np.concatenate([2 * found.a_group, 2 * found.b_group + 1]), kind="stable")
        part = np.concatenate([found.a_part, found.b_part])[order]
        pieces = list(map(self.named.__getitem__, names[order].tolist()))
        return pieces, np.searchsorted(part, np.arange(part[-1] + 2 if len(part) else 1))


class _Digest:
    """What is known of one text after some of its parts."""

    def __init__(self):
        self.whole, self.n = True, np.zeros(4, np.int64)
        self.groups, self.last = hashlib.sha256(), ""
        self.pairs: list[np.ndarray] = []

    def add(self, counts: np.ndarray, pieces: list[str], pairs: np.ndarray) -> None:
        self.n += counts
        written = self.last + "".join(pieces)
        self.groups.update(written[:-1].encode())  # no mark follows the last group
        self.last = written[-1:]
        self.pairs.append(pairs)

    def row(self) -> tuple:
        if not self.whole or not self.n[0]:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        pairs, times = np.unique(np.concatenate(self.pairs), return_counts=True)
        return *self.n.tolist(), self.groups.hexdigest(), pairs, times


def _digests(aligner: Aligner, texts: list[str]) -> Iterator[tuple]:
    """(n_a, n_b, n_groups, n_links, groups_sha256, pairs, times) of each text, in order."""
    known = [_Digest() for _ in texts]
    done, load, chars = 0, [], 0

    def settle() -> None:
        a_ids, b_ids, spelt = aligner.encode([part for _, part in load])
        for (i, _), fine in zip(load, spelt, strict=True):
            known[i].whole &= fine
        kept = [k for k, (i, _) in enumerate(load) if known[i].whole]
        found = aligner.align([a_ids[k] for k in kept], [b_ids[k] for k in kept])
        pieces, starts = aligner.written_groups(found)
        rows = found.links.rows()
        pairs = found.a_ids[rows] * len(aligner.b.tokens) + found.b_ids[found.links.indices]
        edges = np.arange(len(kept) + 1)
        a, b, links = (np.searchsorted(x, edges) for x in (found.a_part, found.b_part, found.a_part[rows]))
        ends = np.diff(found.a_group, append=-1) != 0
        groups = np.concatenate([[0], np.cumsum(ends)])[a]
        counts = np.stack([np.diff(x) for x in (a, b, groups, links)], axis=1)
        for j, k in enumerate(kept):
            known[load[k][0]].add(counts[j], pieces[starts[j]:starts[j + 1]], pairs[links[j]:links[j + 1]])
        load.clear()

    for i, text in enumerate(texts):
        for part in aligner.parts(text) if text else ():
            load.append((i, part))
            chars += len(part)
            if chars >= LOAD_CHARS:
                settle()
                chars = 0
                for done in range(done, i):
                    yield known[done].row()
                    known[done] = None
                done = i
    if load:
        settle()
    for digest in known[done:]:
        yield digest.row()


def _count_pairs(rows: DataFrame, n_b: int) -> DataFrame:
    """(pair, links, best): how many links hold each id pair, and whether none of its B id's pairs has more."""
    each = rows.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.*")
    counts = stored(each.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("links")), "token-pairs")
    b_id = F.col("pair") % n_b
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("links").alias("highest"))  # as many rows as B has ids, at most
    return stored(counts.join(F.broadcast(highest), b_id == F.col("b")).select(
        "pair", "links", (F.col("links") == F.col("highest")).alias("best")), "token-pairs")


def _common_pairs(counts: DataFrame, limit: int) -> np.ndarray:
    """Pair, links and best of at most ``limit`` common pairs, by pair. An entry of no pair comes first."""
    found = commonest(counts, "links", limit).select("pair", "links", F.col("best").cast("long")).toPandas()
    return np.hstack([[[-1], [0], [0]], found.sort_values("pair").to_numpy(np.int64).T])


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text): its tokens, groups and links.

    ``n_best`` counts the links whose id pair no other pair of the same B id exceeds over all
    documents, and ``count_sum`` adds up the corpus-wide counts of the links' pairs. The
    commonest ``common_pairs`` pairs are handed to every task; the rest are joined.
    """
    spark = docs.sparkSession
    with open(a_file, "rb") as a, open(b_file, "rb") as b:
        contents = (a.read(), b.read())
    files, n_b = spark.sparkContext.broadcast(contents), len(PieceTokenizer(contents[1]).tokens)
    columns = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        for batch in batches:
            ids, at = pd.array(batch["doc_id"], "Int64"), 0
            rows: list[tuple] = []
            size = 0
            for row in _digests(aligner, batch["text"].tolist()):
                rows.append(row)
                size += len(row[-1])
                if size > 1_000_000 or at + len(rows) == len(ids):
                    made = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                    made.insert(0, "doc_id", ids[at:at + len(rows)])
                    yield made
                    at, rows, size = at + len(rows), [], 0

    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    aligned = source.mapInPandas(align, f"{columns}, pairs array<long>, times array<long>")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "token-links")
    counts = _count_pairs(aligned, n_b)
    common = spark.sparkContext.broadcast(_common_pairs(counts, common_pairs))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = common.value
        for batch in batches:
            sizes = batch["pairs"].map(len).to_numpy(np.int64)
            pairs, times = (np.concatenate([*batch[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("pairs", "times"))
            at = np.searchsorted(known[0], pairs, side="right") - 1
            found = known[0][at] == pairs
            sums = [np.concatenate([[0], np.cumsum(times * found * known[c][at])]) for c in (2, 1)]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            rare = [np.flatnonzero(~found[i:j]) + i for i, j in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.assign(n_best=np.diff(sums[0][ends]), count_sum=np.diff(sums[1][ends]),
                               pairs=pd.Series([pairs[r] for r in rare], dtype=object), times=pd.Series([times[r] for r in rare], dtype=object))

    summed = aligned.mapInPandas(add_up, f"{columns}, pairs array<long>, times array<long>, row long, n_best long, count_sum long")
    summed = stored(summed, "token-sums")
    rare = summed.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.times")
    rest = rare.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best").cast("long")).alias("rare_best"), F.sum(F.col("times") * F.col("links")).alias("rare_sum"))
    return summed.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
