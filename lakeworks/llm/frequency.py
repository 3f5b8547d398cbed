"""The most frequent values of a counted table, as many as a driver and a broadcast can take."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counted: DataFrame, count: str, limit: int) -> pa.Table:
    """All rows whose count reaches the least power of two that at most ``limit`` rows reach.

    The limit comes from 64 row counts, so no task has to sort or send more than it contributes.
    ``counted`` is read twice and should be stored.
    """
    sizes = counted.groupBy(F.length(F.bin(count)).alias("digits")).count().collect()
    rows, least = 0, 64
    for digits, n in sorted(sizes, reverse=True):
        rows += n
        if rows > limit:
            break
        least = digits
    return counted.filter(F.length(F.bin(count)) >= least).toArrow()
