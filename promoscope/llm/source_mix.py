"""Mixing document sources to target weights with pivotal dependent rounding.

A source's target divided by its size is the number of copies expected of each of its
documents. The whole part is taken as it is; the fractions are rounded together: a document
is paired with the documents after it, and words move from one side to the other, in a
direction drawn by chance, until one side is wholly in or out. Each document keeps its
expected share, and the words taken from a source stay the same at every step. This happens
in blocks of bounded size; the one undecided document of each block goes on to the next
level of a reduction tree, and the last one of a source to its nearer whole number of copies.

Draws are hashes of the document, so a rerun takes the same documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promoscope.operators.ordered import ordered_positions
from promoscope.session import stored

BLOCK = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, limit: float) -> DataFrame:
    """(source, source_size, n_docs, target): words to take of each source.

    Sources in the order of their names' code points, null last, weigh ``weights`` in turn and
    divide ``share`` times all words. A target stops at ``limit`` times its source's size; what
    is left over is divided by weight among the others until none is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    placed = ordered_positions(totals, [], [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod("_pos", F.lit(len(weights))) + 1).cast("int"))
    table = stored(placed.select("source", "source_size", "n_docs", weight.alias("weight")), "mix-sources")
    cap = F.col("source_size") * F.lit(limit)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    rate = 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(rate)
        capped, open_weight = table.agg(F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not open_weight or (share * total - capped) / open_weight <= rate:
            break
        rate = (share * total - capped) / open_weight
    return table.select("source", "source_size", "n_docs", F.least(cap, F.col("weight") * F.lit(rate)).alias("target"))


def settle_parts(size: np.ndarray, part: np.ndarray, draw: np.ndarray) -> tuple[np.ndarray, int]:
    """Rounds fractional copies ``part``; returns them and the index left undecided (-1: none).

    Each document in turn is paired with the rest, which gives or takes words as one. Sorted
    from the largest document down, the undecided one is then among the smallest. The rest's
    parts all move alike, so they are kept as ``scale * part + shift``.
    """
    out = np.zeros(len(part))
    scale, shift = 1.0, 0.0
    later = np.append(np.cumsum((size * part)[::-1])[::-1][1:], 0.0).tolist()
    later_size = np.append(np.cumsum(size[::-1])[::-1][1:], 0.0).tolist()
    for i, (s, p, u) in enumerate(zip(size.tolist(), part.tolist(), draw.tolist(), strict=True)):
        now = min(1.0, max(0.0, scale * p + shift))
        held = scale * later[i] + shift * later_size[i]
        room = later_size[i] - held
        up, down = min((1.0 - now) * s, max(held, 0.0)), min(now * s, max(room, 0.0))
        if up + down > 1e-9 * s:
            if u * (up + down) < down:
                now, left = now + up / s, 1.0 - up / held
                scale, shift = scale * left, shift * left
            else:
                now, left = now - down / s, 1.0 - down / room
                scale, shift = scale * left, 1.0 - left + shift * left
        if 1e-9 < now < 1.0 - 1e-9:
            # The rest is used up: each of its parts is now 0 or 1.
            out[i] = now
            out[i + 1:] = np.round(np.clip(scale * part[i + 1:] + shift, 0.0, 1.0))
            return out, i
        out[i] = round(now)
    return out, -1


def _round_blocks(rows: DataFrame, last: bool) -> DataFrame:
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "draw", "unit"], ascending=[False, True, True]).reset_index(drop=True)
        part, held = settle_parts(block["size"].to_numpy(np.float64), block["part"].to_numpy(), block["draw"].to_numpy())
        if last and held >= 0:
            part[held], held = round(part[held]), -1
        return block.assign(part=part, held=np.arange(len(block)) == held)

    return rows.groupBy("source", "block").applyInPandas(settle, rows.schema.simpleString()[7:-1] + ",held:boolean")


def copies(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """(doc_id, text_hash, source, size, n_rows, source_size, target, copies) per distinct document.

    Rows that repeat a doc_id, source and text are one document: they get the same number of
    copies. Documents without words weigh nothing and get no copies. Columns other than
    doc_id, text and source are not read.
    """
    units = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
                   .groupBy("doc_id", "source", "text_hash").agg(F.first("size").alias("size"), F.count(F.lit(1)).alias("n_rows")), "mix-documents")
    targets = stored(source_targets(units.select("source", (F.col("size") * F.col("n_rows")).alias("size")), weights, share, limit), "mix-targets")
    same = units["source"].eqNullSafe(targets["source"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (units.join(targets, same).drop(targets["source"]).withColumn("expected", expected)
            .withColumn("unit", F.xxhash64("doc_id", "text_hash")))
    whole = F.floor(F.col("expected") + F.lit(1e-12))
    rows = stored(rows.withColumn("copies", F.when(F.col("size") > 0, whole).otherwise(0)), "mix-expected")
    level = (rows.where("size > 0").select("source", "doc_id", "text_hash", "unit", (F.col("size") * F.col("n_rows")).alias("size"), "n_docs",
             F.greatest(F.col("expected") - F.col("copies"), F.lit(0.0)).alias("part")).where("part > 1e-12"))
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    settled, depth = None, 0
    while True:
        depth += 1
        last = largest <= BLOCK
        n_blocks = F.lit(1) if last else F.ceil(F.col("n_docs") / F.lit(float(BLOCK) ** depth))
        dealt = (level.withColumn("block", F.pmod(F.xxhash64("unit", F.lit(depth)), n_blocks))
                 .withColumn("draw", F.pmod(F.xxhash64("unit", F.lit(-depth)), F.lit(1 << 40)) / F.lit(float(1 << 40))))
        done = stored(_round_blocks(dealt, last), "mix-level")
        decided = done.where("not held").select("source", "doc_id", "text_hash", F.col("part").cast("long").alias("more"))
        settled = decided if settled is None else settled.unionByName(decided)
        if last:
            break
        level, largest = done.where("held").select(*level.columns), -(-largest // BLOCK)
    key = ["doc_id", "text_hash"]
    more = settled.select(*key, "more", F.col("source").alias("_source"))
    joined = rows.alias("r").join(more.alias("m"), (F.col("r.doc_id").eqNullSafe(F.col("m.doc_id"))) & (F.col("r.text_hash") == F.col("m.text_hash"))
                                  & F.col("r.source").eqNullSafe(F.col("m._source")), "left")
    return joined.select("r.doc_id", "r.text_hash", "r.source", "r.size", "r.n_rows", "r.source_size", "r.target",
                         (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as its document has copies."""
    taken = copies(docs, **options).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("source").alias("_source"), F.col("copies").cast("int").alias("_copies"))
    rows = docs.withColumn("_text_hash", F.xxhash64("text"))
    match = (F.col("doc_id").eqNullSafe(F.col("_id"))) & (F.col("_text_hash") == F.col("_hash")) & F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(taken, match).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
