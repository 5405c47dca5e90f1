"""Broadcast joins guarded by a measured size.

Per-group tables (one row per offer, segment or period) are usually tiny, and joining
them by broadcast avoids shuffling the large side. Their size still depends on the data,
so it is measured first: the small side is materialised once in the shared checkpoint
folder, counted, and marked for broadcast only when it is within a row bound. Beyond the
bound it is returned unmarked and the join shuffles both sides, which works at any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.session import checkpoint

BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` materialised, and hinted for broadcast only if it has at most ``max_rows`` rows."""
    small = checkpoint(small)
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
