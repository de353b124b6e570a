"""Dealing rows out to tasks in parts whose size does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: What a task sorts or groups at once; an order line takes some 100 bytes of its memory.
ROWS_IN_PART = 500_000


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` with the rows of each ``key`` in one part, and more parts the more rows there are.

    Adaptive execution merges the parts of a shuffle until there is one for each core, so a
    task's memory would grow with the table. It leaves these as they are, and joins and
    groupings by ``key`` use them without another shuffle. ``df`` is counted first, so it
    should be a stored table.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_IN_PART))
    return df.repartition(parts, key)
