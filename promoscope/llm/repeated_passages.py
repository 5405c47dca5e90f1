"""Removes passages that stand earlier in the same collection, by suffix automata.

A window is a run of ``length`` words. A word goes if it is in a window that also starts
earlier: in a document with a smaller doc_id, or before in its own.

1. Each window has an anchor, its least run of ``ANCHOR`` words by hash. Equal windows have
   equal anchors, and neighbouring windows mostly share theirs, so anchors are few.
2. The first appearance of every anchor that comes again, with the words around it, is the
   reference. It is dealt into shards of bounded size, each a suffix automaton.
3. A later appearance can only match where its anchor first stands. So each automaton goes to
   the tasks that hold such passages, however many those are, and to no others. The passages
   stream through it, and runs of ``length`` words that end earlier in it are repeats.
4. Windows whose anchor first stands among other words are compared with each other.

Rows with the same doc_id and text are one document and share its result. Different texts
with one doc_id go by a hash of the text. Documents without a doc_id come last. Null, empty
and short texts lose nothing but extra white space.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.bloom import build_bloom, might_contain
from promoscope.llm.suffix_automaton import SuffixAutomaton
from promoscope.llm.words import hash_words, mix
from promoscope.session import stored

ANCHOR = 8
LOAD_WORDS = 400_000
REFERENCE_WORDS = 100_000
STREAMED_WORDS = 1_000_000
# Words that an anchor adds to a passage on average, for the number of shards.
WORDS_PER_ANCHOR = 7
# A place is the word's number in its text, below a hash of the text that tells apart texts with one doc_id.
TEXT = 1 << 36


def split_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").split()


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the window at each place: (its place, its hash)."""
    runs = np.full(max(len(words) - ANCHOR + 1, 0), ANCHOR, np.uint64)
    for i in range(ANCHOR):
        runs = mix(runs ^ words[i:len(runs) + i])
    least, at = runs, np.arange(len(runs))
    reach, wanted = 1, length - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        n = max(len(least) - step, 0)
        later = least[step:] < least[:n]  # of equals the first one stays
        least, at = np.where(later, least[step:], least[:n]), np.where(later, at[step:], at[:n])
        reach += step
    return at, least


def _anchor_table(texts: DataFrame, length: int) -> DataFrame:
    """(anchor, doc, place) for every anchor of the windows of ``texts`` (doc, base, text)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            load: list[tuple] = []
            words = 0
            for number, (doc, base, text) in enumerate(zip(batch["doc"], batch["base"], batch["text"], strict=True), 1):
                hashes = hash_words(split_words(text))
                if len(hashes) >= length:
                    load.append((doc, base, hashes))
                    words += len(hashes)
                if load and (words >= LOAD_WORDS or number == len(batch)):
                    docs, bases, parts = zip(*load, strict=True)
                    sizes = np.array([len(p) for p in parts])
                    starts = np.cumsum(sizes) - sizes
                    owner = np.repeat(np.arange(len(parts)), sizes)
                    at, least = anchors(np.concatenate(parts), length)
                    inside = owner[:len(at)] == owner[length - 1:]
                    at, least = at[inside], least[inside]
                    new = np.diff(at, prepend=-1) > 0
                    at, least = at[new], least[new]
                    yield pd.DataFrame({"anchor": least.view(np.int64), "doc": np.array(docs)[owner[at]],
                                        "place": np.array(bases)[owner[at]] + at - starts[owner[at]]})
                    load, words = [], 0

    return texts.mapInPandas(read, "anchor long, doc long, place long")


def _passages(texts: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """The words around the ``asked`` places (doc, place, shard, n_tasks, first), for the tasks that need them."""
    around = length - ANCHOR
    by_text = asked.groupBy("doc", (F.col("place") - F.col("place") % TEXT).alias("base")).agg(
        F.collect_list(F.struct("shard", "first", "n_tasks", "place")).alias("asked"))
    by_text = by_text.select("doc", "base", *[f"asked.{c}" for c in ("shard", "first", "n_tasks", "place")])

    def spans(shards: np.ndarray, first: np.ndarray, n_tasks: np.ndarray, places: np.ndarray) -> Iterator[list]:
        """[shard, first, n_tasks, start, end] of the runs of words around places that touch."""
        span: list = [None] * 5
        for shard, is_first, n, place in sorted(zip(*(x.tolist() for x in (shards, first, n_tasks, places)), strict=True)):
            if span[:2] == [shard, is_first] and place - around <= span[4]:
                span[4] = place + length
            else:
                if span[4]:
                    yield span
                span = [shard, is_first, n, max(place - around, 0), place + length]
        yield span

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, base, text, *asked, places in zip(*(batch[c] for c in ("doc", "base", "text", "shard", "first", "n_tasks", "place")), strict=True):
                words = split_words(text)
                for shard, first, n_tasks, start, end in spans(*asked, places - base):
                    for task in range(n_tasks) if first else [doc % n_tasks]:
                        rows.append((shard, task, first, doc, base + start, b" ".join(words[start:end])))
            yield pd.DataFrame(rows, columns=["shard", "task", "first", "doc", "place", "words"])

    wanted = build_bloom(by_text.select(F.xxhash64("doc", "base").alias("h")), "h")
    listed = texts.where(might_contain(texts.sparkSession, wanted, F.xxhash64("doc", "base")))
    return listed.join(by_text, ["doc", "base"]).mapInPandas(
        cut, "shard long, task long, first boolean, doc long, place long, words binary")


def _matched(passages: DataFrame, length: int) -> DataFrame:
    """Repeated runs as (doc, place, n), and with n = 0 and a hash (h1, h2) the windows that end nowhere earlier in the reference."""

    def stream(rows: pd.DataFrame) -> pd.DataFrame:
        reference = rows[rows["first"]].sort_values(["doc", "place"])
        automaton = SuffixAutomaton((doc, place, words.split()) for doc, place, words in
                                    zip(reference["doc"], reference["place"], reference["words"], strict=True))
        repeats, other_places, hashes = array("q"), array("q"), bytearray()
        later = rows[~rows["first"]]
        for doc, start, joined in zip(later["doc"], later["place"], later["words"], strict=True):
            words, begun = joined.split(), None
            for i, found in enumerate(automaton.first_ends(words, length)):
                if found and found < (doc, start + i + length - 1):
                    if begun is None:
                        begun = i
                    continue
                if begun is not None:
                    repeats.extend((doc, start + begun, i - begun + length - 1))
                    begun = None
                other_places.extend((doc, start + i))
                hashes += xxhash.xxh3_128_digest(b" ".join(words[i:i + length]))
            if begun is not None:
                repeats.extend((doc, start + begun, len(words) - begun))
        found = np.frombuffer(repeats, np.int64).reshape(-1, 3)
        others = np.hstack([np.frombuffer(other_places, np.int64).reshape(-1, 2), np.frombuffer(hashes, np.int64).reshape(-1, 2)])
        made = np.zeros((len(found) + len(others), 5), np.int64)
        made[:len(found), :3] = found
        made[len(found):, [0, 1, 3, 4]] = others
        return pd.DataFrame(made, columns=["doc", "place", "n", "h1", "h2"])

    return passages.groupBy("shard", "task").applyInPandas(stream, "doc long, place long, n long, h1 long, h2 long")


def _later_than_first(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The first place of every key that comes again, and the rows of ``rows`` at other places."""
    first = stored(rows.groupBy(*keys).agg(F.min(F.struct("doc", "place")).alias("source"), F.max(F.struct("doc", "place")).alias("last"))
                   .where("source <> last").drop("last"), "repeat-sources")
    return first, rows.join(first, [*keys]).where(F.struct("doc", "place") != F.col("source"))


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(doc, place, n): runs of words in ``texts`` (doc, base, text) whose every window starts earlier too. Runs may overlap."""
    found = stored(_anchor_table(texts, length), "repeat-anchors")
    first, later = _later_than_first(found, "anchor")
    n_shards = first.count() * WORDS_PER_ANCHOR // REFERENCE_WORDS + 1
    shard = F.pmod(F.xxhash64("source.doc", F.shiftright("source.place", 16)), F.lit(n_shards)).alias("shard")
    later = stored(later.select("doc", "place", shard), "repeat-places")
    tasks = later.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) * WORDS_PER_ANCHOR / STREAMED_WORDS).alias("n_tasks"))
    asked = later.withColumn("first", F.lit(False)).unionByName(first.select("source.*", shard, F.lit(True).alias("first")))
    matched = stored(_matched(_passages(texts, asked.join(tasks, "shard"), length), length), "repeat-runs")
    _, others = _later_than_first(matched.where("n = 0").select("doc", "place", "h1", "h2"), "h1", "h2")
    return matched.where("n > 0").select("doc", "place", "n").unionByName(others.select("doc", "place", F.lit(length).cast("long").alias("n")))


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the words that stay, joined by one space, as ``text``.

    ``n_words`` and ``n_removed`` count the words of the whole text and those that went;
    input columns of these names are replaced. Every row stays.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), text.alias("text"),
                        (F.pmod(F.xxhash64(text), F.lit(1 << 27)) * TEXT).alias("base"), F.struct("*").alias("row"))
    runs = repeated_runs(texts.select("doc", "base", "text"), length)
    runs = stored(runs.groupBy("doc", (F.col("place") - F.col("place") % TEXT).alias("base")).agg(
        F.collect_list(F.struct((F.col("place") % TEXT).alias("start"), "n")).alias("runs")).select(
        "doc", "base", F.col("runs.start").alias("starts"), F.col("runs.n").alias("sizes")), "repeats-by-text")

    @F.pandas_udf("n_words long, n_removed long, text string")
    def keep(text: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, begins, lengths in zip(text, starts, sizes, strict=True):
            words = split_words(whole)
            kept = words
            if begins is not None:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, begins, 1)
                np.add.at(change, np.add(begins, lengths), -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    touched = build_bloom(runs.select(F.xxhash64("doc", "base").alias("h")), "h")
    flagged = texts.withColumn("listed", might_contain(docs.sparkSession, touched, F.xxhash64("doc", "base")))
    whole = flagged.where("not listed").select("row", keep("text", F.lit(None).cast("array<long>"), F.lit(None).cast("array<long>")).alias("kept"))
    cut = flagged.where("listed").join(runs, ["doc", "base"], "left").select("row", keep("text", "starts", "sizes").alias("kept"))
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    return whole.unionByName(cut).select(*columns, "kept.*")
