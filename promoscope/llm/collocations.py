"""Phrases of two or three words that occur together more often than their parts suggest.

1. Every word is counted per language. A phrase is only as frequent as its rarest word, so
   words below the least count end a phrase and are left out from here on.
2. Each task packs its phrases as word ids into counting quotient filters. The filters'
   shards merge into exact counts over all documents.
3. At most ``COMMON_WORDS`` words have such ids. Phrases with any other word are counted as
   rows of word hashes, so that the size of the vocabulary limits nothing but the speed.
4. Frequent phrases are joined with the counts of their parts and scored in exact arithmetic.

A null language is ``und`` and a null text is empty. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promoscope.llm.commonest import commonest
from promoscope.llm.quotient_filter import QuotientFilter
from promoscope.session import stored

COMMON_WORDS = 1 << 20
ID_BITS = 21
TASK_KEYS = 4_000_000
SHARD_KEYS = 4_000_000
END = b"."
# Characters that end a piece of text; no phrase goes across them.
ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", END * 9)


def split_pieces(text: str) -> list[bytes]:
    """Words in order, with A-Z lower-cased, and ``END`` wherever a piece ends."""
    return text.encode("utf-8", "replace").lower().translate(ENDS).replace(END, b" . ").split()


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, n) for every word of ``texts`` (lang, text)."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def rows() -> pd.DataFrame:
            found = [(lang, word.decode(), n) for lang, words in counts.items() for word, n in words.items() if word != END]
            counts.clear()
            return pd.DataFrame(found, columns=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                counts.setdefault(lang, Counter()).update(split_pieces(text))
            if sum(map(len, counts.values())) > 1_000_000:
                yield rows()
        yield rows()

    return texts.mapInPandas(tally, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _hashed(words: DataFrame) -> tuple[DataFrame, str]:
    """``words`` with a hash that no two words of any languages share, and the salt that makes it so."""
    for salt in map("\n".__mul__, count()):
        hashed = words.withColumn("id", F.xxhash64(F.concat("lang", F.lit(salt)), "word"))
        if hashed.groupBy("id").count().where("count > 1").isEmpty():
            return hashed, salt


def hash_pieces(lang: str, texts: pd.Series, salt: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts`` in order, and which of them are ends of pieces."""
    words = [w for text in texts for w in (*split_pieces(text), END)]
    seed = xxhash.xxh64_intdigest((lang + salt).encode(), 42)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words)).view(np.int64)
    return hashes, hashes == np.uint64(xxhash.xxh64_intdigest(END, seed)).view(np.int64)


def _runs(hashes: np.ndarray, open_: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` consecutive entries that are all open, one row each."""
    n = max(len(hashes) - length + 1, 0)
    whole = np.logical_and.reduce([open_[i:n + i] for i in range(length)])
    return np.stack([hashes[i:n + i][whole] for i in range(length)], axis=1)


def _count_common(texts: DataFrame, ids: np.ndarray, salt: str, least: int, n_words: int) -> DataFrame:
    """(w1, w2, w3, a) for phrases of words in ``ids`` (sorted hashes) that occur at least ``least`` times."""
    shared = texts.sparkSession.sparkContext.broadcast(ids)
    shard_bits = max(2 * n_words // SHARD_KEYS, 0).bit_length()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, filters, size = shared.value, [], 0

        def shards() -> pd.DataFrame:
            return pd.DataFrame(QuotientFilter.merged(filters).shards(shard_bits), columns=["shard", "filter"])

        for batch in batches if len(known) else ():
            for lang, rows in batch.groupby("lang"):
                hashes, _ = hash_pieces(lang, rows["text"], salt)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                number, found = (at + 1).astype(np.uint64), known[at] == hashes
                keys = [np.bitwise_or.reduce([runs[:, i] << np.uint64(ID_BITS * (length - 1 - i)) for i in range(length)])
                        for length in (2, 3) for runs in [_runs(number, found, length)]]
                filters.append(QuotientFilter.of(np.concatenate(keys)))
                size += len(filters[-1].places)
            if size > TASK_KEYS:
                yield shards()
                filters, size = [], 0
        if size:
            yield shards()

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [QuotientFilter.unpacked(s, f, shard_bits) for s, f in zip(rows["shard"], rows["filter"], strict=True)]
        keys, counts = QuotientFilter.merged(parts).at_least(least)
        numbers = [(keys >> np.uint64(ID_BITS * i)).astype(np.int64) & ((1 << ID_BITS) - 1) for i in (2, 1, 0)]
        three = numbers[0] > 0
        first, second = np.where(three, numbers[0], numbers[1]), np.where(three, numbers[1], numbers[2])
        words = [pd.array(shared.value[np.maximum(x, 1) - 1], "Int64") for x in (first, second, numbers[2])]
        words[2][~three] = pd.NA
        return pd.DataFrame({"w1": words[0], "w2": words[1], "w3": words[2], "a": counts})

    packed = texts.mapInPandas(pack, "shard int, filter binary")
    return packed.groupBy("shard").applyInPandas(merge, "w1 long, w2 long, w3 long, a long")


def _count_others(texts: DataFrame, ids: np.ndarray, salt: str, least: int) -> DataFrame:
    """As ``_count_common``, for phrases with a word that is not in ``ids``."""
    shared = texts.sparkSession.sparkContext.broadcast(ids)

    def list_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                hashes, ends = hash_pieces(lang, rows["text"], salt)
                for length in (2, 3):
                    runs = _runs(hashes, ~ends, length)
                    runs = runs[~np.isin(runs, shared.value).all(axis=1)]
                    yield pd.DataFrame({"w1": runs[:, 0], "w2": runs[:, 1],
                                        "w3": pd.array(runs[:, 2] if length == 3 else [None] * len(runs), "Int64")})

    phrases = texts.mapInPandas(list_phrases, "w1 long, w2 long, w3 long")
    return phrases.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its text and the counts and score of its lowest-scoring cut, the first of equals."""
    for i in (1, 2, 3):
        word = words.select(F.col("id").alias(f"w{i}"), F.col("n").alias(f"n{i}"), F.col("word").alias(f"t{i}"),
                            *(["lang"] if i == 1 else []))
        phrases = phrases.join(word, f"w{i}", "left" if i == 3 else "inner")
    pairs = phrases.where("w3 is null").select("w1", "w2", "a")
    phrases = phrases.join(pairs.withColumnRenamed("a", "a12"), ["w1", "w2"], "left")
    phrases = phrases.join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("a23")), ["w2", "w3"], "left")

    def cut(k: int, left: str, right: str) -> str:
        score = f"cast((cast(1000000 as decimal(38, 0)) * a * a) div (cast({left} as decimal(19, 0)) * {right}) as long)"
        return f"struct({score} as score, {k} as k, {left} as l, {right} as r)"

    best = F.expr(f"if(w3 is null, {cut(1, 'n1', 'n2')}, least({cut(1, 'n1', 'a23')}, {cut(2, 'a12', 'n3')}))")
    return phrases.withColumn("best", best).select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "w1", "w2", "w3", "a", "best.*")


def _not_within(phrases: DataFrame, num: int, den: int) -> DataFrame:
    """Phrases without those inside a longer one that is at least ``num / den`` times as frequent."""
    longer = phrases.where("w3 is not null").select(F.explode(F.array(F.struct("w1", "w2", "a"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))).alias("x"))
    longest = longer.select("x.*").groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    held = F.col("w3").isNull() & (F.coalesce("longer", F.lit(0)) * den >= F.col("a") * num)
    return phrases.join(longest, ["w1", "w2"], "left").where(~held)


def mine_phrases(docs: DataFrame, least: int = 10, num: int = 50, den: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (lang, text) by score.

    Columns: lang, rank, phrase, ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n``
    (all words of the language) and score, ``a * a / (l * r)`` in millionths. Phrases within a
    longer one that is at least ``num / den`` times as frequent are left out.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, salt = _hashed(stored(count_words(texts), "phrase-words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = totals.agg(F.sum("total")).first()[0] or 0
    frequent = stored(words.where(F.col("n") >= least), "phrase-vocabulary")
    common = commonest(frequent, "n", COMMON_WORDS)
    ids = np.sort(common.select("id").toPandas()["id"].to_numpy(np.int64))
    phrases = _count_common(texts, ids, salt, least, n_words)
    if frequent.count() > len(ids):
        phrases = phrases.unionByName(_count_others(texts, ids, salt, least))
    scored = stored(_scored(stored(phrases, "phrase-counts"), frequent), "phrase-scores")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _not_within(scored, num, den).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                             F.col("total").alias("n"), "score")
