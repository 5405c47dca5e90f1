"""A blocked Bloom filter built by Spark and probed in numpy.

Each key sets one bit in each of the eight 32-bit words of one 32-byte block, so a probe
touches a single cache line. The filter's size is bounded by ``max_bytes``: with more keys
than it has room for, more absent keys pass, which the exact join behind it removes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
BLOCK_BYTES = 4 * WORDS
BITS_PER_KEY = 16
MAX_BYTES = 4 * 1024 * 1024


class BlockedBloom:
    """Bits of the listed 64-bit key hashes; ``contains`` has no false negatives."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        rows = self.blocks[np.mod(hashes, len(self.blocks))]
        want = np.uint32(1) << ((hashes[:, None] >> _bit_shifts()) & 31).astype(np.uint32)
        return ((rows & want) == want).all(axis=1)


def _bit_shifts() -> np.ndarray:
    return np.arange(WORDS, dtype=np.int64) * 5 + 22


def build_bloom(hashes: DataFrame, column: str, max_bytes: int = MAX_BYTES) -> BlockedBloom:
    """Filter of the long hashes in ``column``; the driver receives at most ``max_bytes`` of blocks."""
    keys = hashes.select(F.col(column).alias("h")).where("h is not null")
    n_blocks = min(max(keys.count() * BITS_PER_KEY // (8 * BLOCK_BYTES) + 1, 16), max_bytes // BLOCK_BYTES)
    words = [F.expr(f"bit_or(shiftleft(1L, cast(shiftright(h, {s}) & 31 as int)))").alias(f"w{i}")
             for i, s in enumerate(_bit_shifts())]
    filled = keys.groupBy(F.pmod("h", F.lit(n_blocks)).alias("block")).agg(*words).toPandas()
    blocks = np.zeros((n_blocks, WORDS), np.uint32)
    if len(filled):
        blocks[filled["block"].to_numpy()] = filled[[f"w{i}" for i in range(WORDS)]].to_numpy(np.int64).astype(np.uint32)
    return BlockedBloom(blocks)


def might_contain(spark, bloom: BlockedBloom, hashes: Column) -> Column:
    """True where the hash may be listed; false is certain. A null hash is never listed."""
    shared = spark.sparkContext.broadcast(bloom)

    @F.pandas_udf("boolean")
    def probe(column: pd.Series) -> pd.Series:
        return pd.Series(shared.value.contains(column.to_numpy(np.int64)))

    return hashes.isNotNull() & probe(F.coalesce(hashes, F.lit(0)))
