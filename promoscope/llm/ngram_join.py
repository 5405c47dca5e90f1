"""Exact n-gram Jaccard join of documents with signature trees.

A document's set holds the hashes of its distinct word shingles. Two documents link when
``den * |A and B| >= num * |A or B|``. The join finds every group of linked documents:

1. Documents with equal sets fall into one class, found by a 64-bit set fingerprint.
2. Sets that link differ in at most D elements, a bound that follows from their sizes. Each
   set is therefore dealt into more than D parts by its elements' hashes, and linked sets
   agree in whole parts, and it follows from the sizes in how many at least. Sets that share
   fewer parts with all others cannot link, so this step loses nothing.
3. The texts of such classes meet in blocks of a bounded number of shingles. In a block, a
   tree of signatures (token bitmaps OR-combined upwards, with the range of set sizes) is
   traversed against itself. Pairs of nodes whose greatest possible overlap is too small are
   pruned, pairs that already belong to one group are skipped, and the rest are compared
   exactly.
4. A candidate group too large for one block is dealt over several. A few of its documents
   visit all its blocks and tie them together. Documents still outside the largest group then
   visit every other block whose sets share enough parts with theirs, so that each pair that
   could link is either compared or already tied.

Rows with a null, empty or blank text have an empty set and link with nothing. Repeated
rows keep one output row each. Rows without a doc_id belong to no group and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.llm.bloom import build_bloom, might_contain
from promoscope.llm.components import connected_components
from promoscope.llm.words import hash_words, mix, shingle_set, size_class, split_words
from promoscope.session import discard, stored

BLOCK_SHINGLES = 600_000
TIES = 8
SIGNATURE_WORDS = 64
FANOUT = 8
PAIRS_AT_ONCE = 4096
SLOTS = 1 << 18
TELLING = 3


class Threshold:
    """The link rule ``num / den`` and the part counts that follow from it."""

    def __init__(self, num: int, den: int):
        self.num, self.den = num, den

    def links(self, shared: int, size_a: int, size_b: int) -> bool:
        return self.den * shared >= self.num * (size_a + size_b - shared)

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Smallest overlap with which two sets of these total sizes can link."""
        return -(-self.num * sizes // (self.num + self.den))

    def classes(self, size: int) -> list[int]:
        """Upper size bounds of classes such that linked sets lie in the same or the next class."""
        upper, low = [], 1
        while not upper or upper[-1] < size:
            upper.append(low * self.den // self.num)
            low = upper[-1] + 1
        return upper + [low * self.den // self.num]

    def differences(self, upper: int) -> int:
        """Most elements in which linked sets can differ when the larger has ``upper`` elements."""
        return 2 * upper * (self.den - self.num) // (self.den + self.num)


def _part_hashes(elements: np.ndarray, weight: np.ndarray, low: int, upper: int, rule: Threshold) -> tuple[np.ndarray, int]:
    """Hashes of parts, and how many of them a linked set shares at least, the larger being in the class low..upper."""
    differ = rule.differences(upper)
    mixed = mix(elements + np.uint64(upper))
    if differ == 0:
        return mixed[:0], 1
    if differ == 1:  # one set is the other and one more element
        whole = mixed.sum(dtype=np.uint64)
        return mix(np.append(whole - mixed, whole)), 1
    spare = spare_parts(low, differ)
    parts = differ + 1 + spare
    part = (mixed % np.uint64(parts)).astype(np.int64)
    sums = np.zeros(parts, np.uint64)
    np.add.at(sums, part, mix(mixed))
    hashes = mix(mix(sums + np.uint64(upper)) + np.arange(parts, dtype=np.uint64))
    telling = np.bincount(part, weight, minlength=parts) >= TELLING
    # More than ``spare`` parts agree. Either one of them is telling, or both sets have more vague parts than that.
    vague = parts - int(telling.sum())
    return (hashes[telling], spare + 1 - vague) if vague <= spare else (hashes, 1)


@lru_cache(maxsize=None)
def spare_parts(size: int, differ: int) -> int:
    """How many parts sets of at least ``size`` elements get beyond one more than they can differ in.

    A part is vague if it is empty or holds only one or two common shingles; unrelated texts
    share such parts. The spare parts are as many as a set seldom has vague ones, so nearly
    all sets can do without theirs.
    """
    for spare in range(1, differ + 1):
        parts = differ + 1 + spare
        empty = parts * exp(-size / parts)
        if 1 + empty + 4 * empty ** 0.5 + parts / 20 <= spare:
            return spare
    return 1 + differ // 4


def candidate_hashes(elements: np.ndarray, common: np.ndarray, rule: Threshold) -> tuple[np.ndarray, int, int, int]:
    """Part hashes of one set, first for partners of its own class and then for those of the next larger one.

    Also says how many hashes are of the first kind, and how many of each kind a partner shares at least.
    """
    weight = np.where(common[(elements % np.uint64(len(common))).astype(np.int64)], 1, TELLING)
    upper = rule.classes(len(elements))
    own = size_class(len(elements), upper)
    low = 1 + (upper[own - 1] if own else 0)
    same, need_same = _part_hashes(elements, weight, low, upper[own], rule)
    larger, need_larger = _part_hashes(elements, weight, upper[own] + 1, upper[own + 1], rule)
    return np.concatenate([same, larger]), len(same), need_same, need_larger


def common_shingles(docs: DataFrame, length: int) -> np.ndarray:
    """Which of ``SLOTS`` hash slots hold a shingle that clearly more texts share than usual.

    Every text is counted. The slots only decide how candidates are sought, never the result.
    Counts of tasks are added up in groups until few are left for the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(sums, (shingle_set(hash_words(split_words(text)), length) % np.uint64(SLOTS)).astype(np.int64), 1)
        yield pd.DataFrame({"counts": [sums.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"counts": [sum(np.frombuffer(c, np.int64) for c in rows["counts"]).tobytes()]})

    sums = stored(docs.select("text").mapInPandas(count, "counts binary"), "shingle-counts")
    rows = sums.count()
    while rows > 64:
        rows = -(-rows // 32)
        sums = stored(sums.groupBy(F.pmod(F.xxhash64("counts"), F.lit(rows))).applyInPandas(add, "counts binary"), "shingle-counts")
    total = sum((np.frombuffer(r[0], np.int64) for r in sums.toLocalIterator()), np.zeros(SLOTS, np.int64))
    usual = total.mean()
    return total > 1.5 * usual + 6 * usual ** 0.5 + 4


def fingerprint(elements: np.ndarray) -> int:
    return int(mix(np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))], np.uint64)).view(np.int64)[0])


def document_sets(docs: DataFrame, length: int, rule: Threshold) -> DataFrame:
    """(doc_id, size, set_id) and ``candidate_hashes`` per row; a set repeated within a task lists its parts once."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, length))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                elements = shingle_set(hash_words(split_words(text)), length)
                set_id = fingerprint(elements) if len(elements) else None
                fresh = set_id is not None and set_id not in seen
                if fresh:
                    seen.add(set_id)
                parts, *counts = candidate_hashes(elements, common.value, rule) if fresh else (None, None, None, None)
                rows.append((len(elements), set_id, parts.view(np.int64) if fresh else None, *counts))
            made = pd.DataFrame(rows, columns=["size", "set_id", "parts", "n_same", "need_same", "need_larger"], dtype=object)
            # A nullable integer column keeps all 64 bits next to nulls.
            yield made.astype({c: "Int64" for c in made.columns if c != "parts"}).assign(doc_id=batch["doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInPandas(
        read, "doc_id long, size long, set_id long, parts array<long>, n_same int, need_same int, need_larger int")


class SignatureTree:
    """Token bitmaps and set sizes of documents, OR-combined over runs of ``FANOUT`` nodes.

    ``surplus`` is the most elements of a set that share a bit with another of its elements;
    an overlap is at most the common bits plus the smaller surplus.
    """

    def __init__(self, sets: list[np.ndarray]):
        bits = np.zeros((len(sets), SIGNATURE_WORDS), np.uint64)
        for row, elements in zip(bits, sets, strict=True):
            place = (elements % np.uint64(64 * SIGNATURE_WORDS)).astype(np.int64)
            np.bitwise_or.at(row, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        size = np.array([len(s) for s in sets], np.int64)
        surplus = size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, size, size, surplus)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, surplus = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(high, starts), np.maximum.reduceat(surplus, starts)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, rule: Threshold) -> np.ndarray:
        bits, low, high, surplus = self.levels[level]
        sizes_fit = (rule.den * high[a] >= rule.num * low[b]) & (rule.den * high[b] >= rule.num * low[a])
        common = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
        return sizes_fit & (common + np.minimum(surplus[a], surplus[b]) >= rule.needed(low[a] + low[b]))


def link_groups(sets: list[np.ndarray], groups: np.ndarray, rule: Threshold) -> np.ndarray:
    """Joins the given groups wherever two of their sets link; returns each set's new group.

    Sets should be ordered so that likely partners are near each other.
    """
    if len(sets) < 2:
        return groups
    tree = SignatureTree(sets)
    groups = groups.copy()
    ends: list = []

    def measure() -> None:
        ends[:] = [(groups, groups)]
        for bits, *_ in tree.levels[:-1]:
            starts = np.arange(0, len(bits), FANOUT)
            ends.append((np.minimum.reduceat(ends[-1][0], starts), np.maximum.reduceat(ends[-1][1], starts)))

    measure()
    todo = [(len(tree.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        low, high = ends[level]
        open_pairs = (low[a] != high[b]) | (high[a] != low[b])
        a, b = a[open_pairs], b[open_pairs]
        if level:
            same = a == b
            fits = same | tree.may_link(level, a, b, rule)
            a, b = a[fits], b[fits]
            below = len(tree.levels[level - 1][0])
            step = np.arange(FANOUT)
            a = np.repeat(a[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            b = np.tile(b[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            keep = (a < below) & (b < below) & ((a < b) | ((a == b) & (level > 1)))
            a, b = a[keep], b[keep]
            todo += [(level - 1, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        fits = tree.may_link(0, a, b, rule)
        changed = False
        for i, j in zip(a[fits].tolist(), b[fits].tolist(), strict=True):
            if groups[i] != groups[j]:
                shared = len(sets[i]) + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
                if rule.links(shared, len(sets[i]), len(sets[j])):
                    groups[groups == max(groups[i], groups[j])] = min(groups[i], groups[j])
                    changed = True
        if changed:
            measure()
    return groups


def _link_blocks(texts: DataFrame, length: int, rule: Threshold) -> DataFrame:
    """Edges (a, b) between the groups of ``texts`` (block, near, text, set_id, grp) that link.

    A row whose text has another set than ``set_id`` belongs to a different text with the same doc_id.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["near", "set_id"])
        sets: dict[int, np.ndarray] = {}
        groups = []
        for text, set_id, group in zip(rows["text"], rows["set_id"], rows["grp"], strict=True):
            if set_id not in sets:
                elements = shingle_set(hash_words(split_words(text)), length)
                if len(elements) and fingerprint(elements) == set_id:
                    sets[set_id] = elements
                    groups.append(group)
        before = np.array(groups, np.int64)
        after = link_groups(list(sets.values()), before, rule)
        moved = before != after
        return pd.DataFrame({"a": before[moved], "b": after[moved]}).drop_duplicates()

    return texts.groupBy("block").applyInPandas(link, "a long, b long")


def _enough(rows: DataFrame, *keys: str) -> DataFrame:
    """The ``keys`` of rows (set_id, larger, need_same, need_larger, ...) with as many shared parts of one kind as a link needs."""
    counts = rows.groupBy(*keys).agg(
        F.count_if(~F.col("larger")).alias("same"), F.count_if("larger").alias("others"),
        F.min("need_same").alias("need_same"), F.min("need_larger").alias("need_larger"))
    return counts.where("same >= need_same or others >= need_larger").select(*keys)


def _shared_parts(sets: DataFrame) -> DataFrame:
    """(set_id, part, larger, first) for every part that several sets have; first is the smallest of them."""
    parts = sets.where("parts is not null").select("set_id", "n_same", F.posexplode("parts").alias("at", "part"))
    ends = parts.select("set_id", "part", (F.col("at") >= F.col("n_same")).alias("larger"),
                        F.expr("min(set_id) over (partition by part)").alias("first"), F.expr("max(set_id) over (partition by part)").alias("last"))
    return ends.where("first <> last").groupBy("part", "set_id", "larger").agg(F.min("first").alias("first"))


def _members(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Sets that may link: (set_id, doc_id, size, need_same, need_larger, near, n_blocks, home)."""
    one = sets.where("set_id is not null").groupBy("set_id").agg(*[F.min(c).alias(c) for c in ("doc_id", "size", "need_same", "need_larger")])
    likely = stored(one.join(_enough(shared.join(one, "set_id"), "set_id"), "set_id"), "ngram-likely")
    meets = shared.join(likely.select("set_id"), "set_id").select(F.col("set_id").alias("a"), F.col("first").alias("b"))
    near = connected_components(meets)
    members = likely.join(near.select(F.col("node").alias("set_id"), F.col("component").alias("near")), "set_id")
    blocks = members.groupBy("near").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).alias("n_blocks"))
    return stored(members.join(blocks, "near").withColumn("home", F.pmod(F.xxhash64("set_id"), "n_blocks")), "ngram-members")


def _everywhere(rows: DataFrame) -> DataFrame:
    """One copy of each row for every block of its candidate group."""
    return rows.withColumn("home", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)))


def linked_sets(docs: DataFrame, sets: DataFrame, shared: DataFrame, length: int, rule: Threshold) -> DataFrame:
    """(set_id, grp) for every set that links with a different one; grp is the same within a group."""
    members = _members(sets, shared)
    total = members.agg(F.sum("size")).first()[0] or 0
    wanted = build_bloom(members.select(F.xxhash64("doc_id").alias("h")), "h")
    texts = docs.select("doc_id", "text").where(might_contain(docs.sparkSession, wanted, F.xxhash64("doc_id")))
    columns = ["doc_id", "set_id", "near", "block", "grp"]

    def links(rows: DataFrame) -> DataFrame:
        return stored(_link_blocks(texts.join(rows.select(*columns), "doc_id"), length, rule), "ngram-links")

    # Small candidate groups share blocks; a large one has its own, which a few of its documents all visit.
    large = members.where("n_blocks > 1")
    ties = (large.groupBy("near", "n_blocks", F.pmod(F.xxhash64("set_id"), F.lit(TIES)).alias("tie"))
            .agg(F.min(F.struct("set_id", "doc_id")).alias("first")).select("near", "n_blocks", "first.*"))
    own = F.when(F.col("n_blocks") > 1, F.xxhash64("near", "home")).otherwise(
        F.pmod(F.xxhash64("near"), F.lit(total // BLOCK_SHINGLES + 1)))
    visits = members.select("doc_id", "set_id", "near", "n_blocks", "home").unionByName(_everywhere(ties))
    edges = links(visits.withColumn("block", own).withColumn("grp", F.col("set_id")))
    groups = connected_components(edges)

    # Documents outside the largest group of a large candidate group meet every block that may hold a partner.
    found = groups.select(F.col("node").alias("set_id"), F.col("component").alias("grp"))
    known = stored(large.join(found, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id")), "ngram-known")
    main = known.groupBy("near", "grp").count().groupBy("near").agg(F.max_by("grp", F.struct("count", "grp")).alias("main"))
    apart = known.join(main, "near").where("grp <> main").drop("main")
    parts = shared.select("set_id", "part", "larger")
    hosts = parts.join(known.select("set_id", "near", "home"), "set_id").select("near", "part", F.col("home").alias("host")).distinct()
    meets = parts.join(apart.drop("size", "doc_id"), "set_id").join(hosts, ["near", "part"]).where("host <> home")
    visits = stored(apart.join(_enough(meets, "set_id", "host"), "set_id").withColumn("home", F.col("host")).drop("host"), "ngram-visits")
    loads = visits.groupBy("near", "home").agg(F.ceil(F.sum("size") / F.lit(BLOCK_SHINGLES)).alias("n_loads"))
    if not loads.isEmpty():
        visitors = visits.join(loads, ["near", "home"]).withColumn("load", F.pmod(F.xxhash64("set_id", F.lit(1)), "n_loads"))
        hosts = known.join(loads, ["near", "home"]).withColumn("load", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_loads") - 1)))
        edges = edges.unionByName(links(visitors.unionByName(hosts).withColumn("block", F.xxhash64("near", "home", "load"))))
        groups = connected_components(edges)
    return groups.select(F.col("node").alias("set_id"), F.col("component").alias("grp"))


def jaccard_groups(docs: DataFrame, length: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, the row's own included.
    """
    rule = Threshold(num, den)
    listed = stored(document_sets(docs, length, rule), "ngram-parts")
    shared = stored(_shared_parts(listed), "ngram-shared")
    sets = stored(listed.drop("parts"), "ngram-sets")
    discard(listed)  # by far the largest table, and few of its parts are shared
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    tied = first.join(linked_sets(docs, sets, shared, length, rule), "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    lowest = tied.groupBy("grp").agg(F.min("first").alias("component_id"))
    of_set = tied.join(lowest, "grp").select("set_id", "component_id")
    return sets.select("doc_id", "size", "set_id").join(of_set, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, length: int = 5, num: int = 80, den: int = 100) -> DataFrame:
    """``docs`` with one document of each group of linked documents, the one with the smallest doc_id.

    Documents without words or without a doc_id stay. Rows that repeat a doc_id and text stay once.
    """
    groups = stored(jaccard_groups(docs, length, num, den), "ngram-groups")
    ids = groups.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("_stays"), F.count(F.lit(1)).alias("_rows"))
    changed = stored(ids.where("not _stays or _rows > 1"), "ngram-changed")
    listed = build_bloom(changed.select(F.xxhash64("doc_id").alias("h")), "h")
    flagged = docs.withColumn("_listed", F.col("doc_id").isNotNull() & might_contain(docs.sparkSession, listed, F.xxhash64("doc_id")))
    checked = flagged.where("_listed").join(changed, "doc_id", "left").where("_stays is null or _stays")
    kept = [flagged.where("not _listed"), checked.where("_rows is null or _rows = 1"),
            checked.where("_rows > 1").dropDuplicates(["doc_id", "text"])]
    kept = [rows.select(*docs.columns) for rows in kept]
    return kept[0].unionByName(kept[1]).unionByName(kept[2])
