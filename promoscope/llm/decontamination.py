"""Finding benchmark passages, copied or paraphrased, inside documents.

Latent semantic retrieval: benchmark passages become TF-IDF vectors, weighted by how many
documents of the whole corpus use each word, and a randomised singular value decomposition
gives their latent space. Windows over every whole document are projected into it, and
windows with a high enough cosine to a passage are candidates. No window counts as heavier
than one full of the passage's own words, so that rare words next to a copy cannot hide it:
some window over a whole copy is always a candidate. A candidate is confirmed by
the longest common subsequence of words between the passage and the text around the window,
and, where that leaves doubt, by its answer: the passage's last words must be there too.

Passages are decomposed in blocks small enough that the latent space keeps all of each
passage; every block is a task of its own. Documents are searched for a bounded load of
blocks at a time, however many passages there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.words import hash_words
from promoscope.session import stored

BLOCK_PASSAGES = 256
RANK = 256
LOAD_PASSAGES = 1024
WINDOW, STRIDE = 32, 8
WINDOWS_AT_ONCE = 64
SLOTS = 1 << 20
COSINE_SHARE = 0.5
COPY_SHARE = 0.7
PARAPHRASE_SHARE = 0.55
ANSWER_WORDS = 5
LEAKS = "array<struct<item_id:bigint,cosine:double,share:double>>"
PUNCTUATION = b".,;:!?\"'()[]{}*"
PARTED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, parted by white space and punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(PARTED).split()


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming over ``a``."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hit = row & places.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def randomised_svd(matrix: np.ndarray, rank: int, seed: int = 11) -> np.ndarray:
    """Orthonormal right singular vectors (columns) of ``matrix`` for its ``rank`` largest singular values."""
    width = min(rank + 10, *matrix.shape)
    sketch = matrix.T @ np.random.default_rng(seed).normal(size=(len(matrix), width))
    for _ in range(2):
        sketch = matrix.T @ (matrix @ np.linalg.qr(sketch)[0])
    basis = np.linalg.qr(sketch)[0]
    _, values, turned = np.linalg.svd(matrix @ basis, full_matrices=False)
    keep = values[:rank] > 1e-9 * max(values[0], 1e-300)
    return (basis @ turned.T)[:, :rank][:, keep]


def word_slots(words: np.ndarray) -> np.ndarray:
    """The slot of each word hash in a table of ``SLOTS`` entries."""
    return (words % np.uint64(SLOTS)).astype(np.int64)


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents the words of each slot occur (at least as often as any one of them), and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, n = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                # Words of one document that share a slot add 1 to it together.
                sums[word_slots(hash_words(list(set(plain_words(text)))))] += 1
                n += 1
        used = np.flatnonzero(sums)
        yield pd.DataFrame({"slot": np.append(used, -1), "n": np.append(sums[used], n)})

    found = docs.select("text").mapInPandas(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = found["slot"].to_numpy(), found["n"].to_numpy()
    counts = np.zeros(SLOTS, np.int64)
    counts[slot[slot >= 0]] = n[slot >= 0]
    return counts, int(n[slot < 0].sum())


def _places(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each word in the sorted vocabulary, and whether it is there at all."""
    if not len(vocabulary):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return place, vocabulary[place] == words


@dataclass
class PassageBlock:
    """Passages of one latent space.

    ``vocabulary`` holds the sorted hashes of their words, ``likeness`` what one occurrence
    of each word adds to the latent inner product with each passage (words x passages),
    ``least`` the cosine that each passage asks for, and ``enough`` the inner product that
    makes a window a candidate however heavy its other words are. ``reach`` bounds what one
    occurrence of each word adds to the inner product with any passage, as a share of its
    ``least`` and of its ``enough``.
    """

    vocabulary: np.ndarray
    likeness: np.ndarray
    least: np.ndarray
    enough: np.ndarray
    reach: np.ndarray
    item_ids: list[int]
    texts: list[list[int]]


def latent_block(item_ids: list[int], texts: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> PassageBlock:
    """The latent space of up to ``BLOCK_PASSAGES`` passages."""
    rows = [_places(t, vocabulary)[0] for t in texts]
    own = np.unique(np.concatenate(rows))
    matrix = np.zeros((len(texts), len(own)))
    for row, places in zip(matrix, rows, strict=True):
        np.add.at(row, np.searchsorted(own, places), weights[places])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    space = randomised_svd(matrix, RANK)
    likeness = ((space * weights[own][:, None]) @ (matrix @ space).T).astype(np.float32)
    length = np.array([len(t) for t in texts])
    # Rounding must not cost a copy of which two windows hold exactly half each.
    least = (1 - 1e-4) * COSINE_SHARE * np.sqrt(np.minimum(length, WINDOW) / np.maximum(length, WINDOW))
    enough = least * np.sqrt([(weights[places] ** 2).mean() * WINDOW for places in rows])
    reach = np.column_stack([(likeness / least).max(axis=1), (likeness / enough).max(axis=1)])
    return PassageBlock(vocabulary[own], likeness, least, enough, np.maximum(reach, 0), item_ids, [t.tolist() for t in texts])


def confirm(passage: list[int], around: list[int]) -> float:
    """Share of the passage's words found in order in ``around``; 0 if too few for a leak."""
    # Words that are there in any order bound those that are there in the passage's order.
    if sum(map(set(around).__contains__, passage)) < min(COPY_SHARE, PARAPHRASE_SHARE) * len(passage):
        return 0.0
    share = common_subsequence(passage, around) / len(passage)
    if share >= COPY_SHARE:
        return share
    answer = passage[-ANSWER_WORDS:]
    if share >= PARAPHRASE_SHARE and common_subsequence(answer, around) == len(answer):
        return share
    return 0.0


def latent_products(place: np.ndarray, known: np.ndarray, block: PassageBlock, first: int, last: int) -> np.ndarray:
    """Latent inner products of the windows from ``first`` to before ``last`` with every passage."""
    words = slice(first * STRIDE, (last - 1) * STRIDE + WINDOW)
    spots = np.flatnonzero(known[words])
    steps = np.zeros((last - first + WINDOW // STRIDE - 1, len(block.least)), np.float32)
    if len(spots):
        used, starts = np.unique(spots // STRIDE, return_index=True)
        steps[used] = np.add.reduceat(block.likeness[place[words][spots]], starts)
    return sum(steps[i:i + last - first] for i in range(WINDOW // STRIDE))


def find_passages(words: np.ndarray, weight: np.ndarray, block: PassageBlock) -> list[tuple[int, float, float]]:
    """(item_id, cosine, share) of each passage of the block that the document holds; ``weight`` is that of each word."""
    place, known = _places(words, block.vocabulary)
    starts = np.arange(0, max(1, len(words) - WINDOW + STRIDE), STRIDE)
    ends = np.minimum(starts + WINDOW, len(words))
    sums = np.zeros((len(words) + 1, 3))
    np.cumsum(weight.astype(np.float64) ** 2, out=sums[1:, 0])
    np.cumsum(block.reach[place] * known[:, None], axis=0, out=sums[1:, 1:])
    norm, by_cosine, by_product = (sums[ends] - sums[starts]).T
    norm = np.sqrt(np.maximum(norm, 1e-12))
    # The most that the words of a window can add up to for any passage.
    hopeful = (by_cosine >= (1 - 1e-4) * norm) | (by_product >= 1 - 1e-4)
    found = {}
    for first in range(0, len(starts), WINDOWS_AT_ONCE):
        last = min(first + WINDOWS_AT_ONCE, len(starts))
        if not hopeful[first:last].any():
            continue
        products = latent_products(place, known, block, first, last)
        for window, item in np.argwhere(products >= np.minimum(norm[first:last, None] * block.least, block.enough)):
            if item not in found:
                passage = block.texts[item]
                a, b = starts[first + window], ends[first + window]
                share = confirm(passage, words[max(0, a - len(passage)):b + len(passage)].tolist())
                if share:
                    found[item] = (block.item_ids[item], float(products[window, item] / norm[first + window]), share)
    return list(found.values())


def mark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: an array of (item_id, cosine, share) of the passages in each whole text.

    ``benchmark`` has item_id and text; null and wordless passages are nowhere found. Null and
    empty documents hold none. No document is shuffled.
    """
    spark = docs.sparkSession
    passages = stored(benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct(), "passages")
    loads = passages.count() // LOAD_PASSAGES + 1
    out = docs.withColumn("leaks", F.array().cast(LEAKS))
    table = None
    for load in range(loads):
        rows = passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(loads)) == load).orderBy("item_id", "text").collect()
        texts = [(r["item_id"], hash_words(plain_words(r["text"]))) for r in rows]
        texts = [(i, t) for i, t in texts if len(t)]
        if not texts:
            continue
        vocabulary = np.unique(np.concatenate([t for _, t in texts]))
        if table is None:
            counts, n_docs = document_frequencies(docs)
            table = np.log((n_docs + 1) / (counts + 1)) + 0.01
            word_weights = spark.sparkContext.broadcast(table.astype(np.float32))
        weights = table[word_slots(vocabulary)]
        blocks = [texts[i:i + BLOCK_PASSAGES] for i in range(0, len(texts), BLOCK_PASSAGES)]
        fitted = spark.sparkContext.parallelize(blocks, len(blocks)).map(
            lambda b, v=vocabulary, w=weights: latent_block([i for i, _ in b], [t for _, t in b], v, w)).collect()
        shared = spark.sparkContext.broadcast(fitted)
        out = out.withColumn("leaks", F.concat("leaks", _search(shared, word_weights)("text")))
    return out


def _search(shared, word_weights):
    @F.pandas_udf(LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        blocks, table = shared.value, word_weights.value
        for texts in batches:
            out = []
            for text in texts:
                words = hash_words(plain_words(text))
                weight = table[word_slots(words)]
                out.append([{"item_id": i, "cosine": c, "share": s} for b in blocks if len(words) for i, c, s in find_passages(words, weight, b)])
            yield pd.Series(out, dtype=object)

    # Not repeated where a plan uses its result twice.
    return search.asNondeterministic()
