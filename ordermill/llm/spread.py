"""Steps that several operators share: running totals and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.sources.shared import saved


def running_totals(df: DataFrame, value: str, order: list[str], group: list[str],
                   total: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``group`` that
    come earlier in ``order``.

    No group has to fit in a task: rows are sorted into ranges of (group,
    order), summed within each range, and shifted by the sums of the ranges
    before it. ``order`` must be unique within a group and ``group`` free of
    nulls. An empty ``group`` gives totals over the whole table. ``ties`` orders
    rows that are equal in ``order``, which then stay in one range.
    """
    ranges = saved(df.repartitionByRange(*group, *order)
                   .withColumn("_range", F.spark_partition_id()))
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "_range").orderBy(*order, *ties).rowsBetween(*earlier)
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(*earlier)
    # One row for each range and group that meet: about as many as ranges and groups.
    shifts = (ranges.groupBy(*group, "_range").agg(F.sum(value).alias("_sum"))
              .withColumn("_shift", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
              .drop("_sum"))
    return (ranges.withColumn(total, F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(shifts, [*group, "_range"])
            .withColumn(total, F.col(total) + F.col("_shift"))
            .drop("_range", "_shift"))


def broadcast_if_small(df: DataFrame, size: str, limit: int = 32 << 20) -> DataFrame:
    """``df`` marked for broadcast if the bytes that the SQL expression ``size`` gives
    per row add up to ``limit`` at most; otherwise as it is, for a shuffled join."""
    held = df.agg(F.sum(F.expr(size))).first()[0] or 0
    return F.broadcast(df) if held <= limit else df
