"""Seeded per-key random draws that do not depend on partitioning.

``rand(seed)`` gives different numbers when the data is split differently. These
draws hash the seed, a salt and the key instead, so a retried or repartitioned task
reproduces them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF


def key_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """Non-negative 63-bit hash of (seed, salt, cols)."""
    parts = [F.lit(int(seed)), F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(*parts).bitwiseAND(F.lit(_MASK))


def key_uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """Uniform draw in [0, 1) per (seed, salt, cols)."""
    return key_hash(seed, salt, *cols).cast("double") / F.lit(float(1 << 63))
