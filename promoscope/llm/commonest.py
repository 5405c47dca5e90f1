"""The commonest rows of a table of counts, as many as a stated limit allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def commonest(rows: DataFrame, column: str, limit: int) -> DataFrame:
    """Rows with the greatest counts in ``column``, at most ``limit`` of them.

    Counts are taken by quarter powers of two, so rows of about equal count stay together
    and only one figure for each power reaches the driver. The rest is for the caller to join.
    """
    power = F.floor(F.log2(column) * 4)
    least, room = None, limit
    for size, n in sorted(map(tuple, rows.groupBy(power.alias("power")).count().collect()), reverse=True):
        room -= n
        if room < 0:
            break
        least = size
    return rows.where(power >= least) if least is not None else rows.limit(0)
