"""Applying logged changes to orders, and comparing tables before and after."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Means computed in another order of rows may differ in their last digits.
DOUBLE_TOLERANCE = 1e-9


def latest_headers(log: DataFrame) -> DataFrame:
    """The header that each order's newest log record states, one row per non-null order_id."""
    fields = F.struct("customer_id", "status", "created_at")
    return (log.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id"))
            .agg(F.max_by(fields, F.struct("arrived_at", "id")).alias("_last"))
            .select("id", "_last.*"))


def logged_lines(log: DataFrame) -> DataFrame:
    """One row per logged line id; redelivered copies are identical rows."""
    return log.dropDuplicates(["id"]).drop("arrived_at")


def replaced(rows: DataFrame, changed: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` with all rows of a changed key replaced, and rows of new keys added."""
    return rows.join(changed.select(key), key, "left_anti").select(rows.columns).unionByName(changed)


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose order count or revenue differs between two daily summaries."""
    both = before.select(
        "date", F.col("order_count").alias("orders_before"), F.col("total_revenue").alias("revenue_before"),
    ).unionByName(after.select(
        "date", F.col("order_count").alias("orders_after"), F.col("total_revenue").alias("revenue_after"),
    ), allowMissingColumns=True)
    orders = [F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("orders_before", "orders_after")]
    revenue = [F.max(c).alias(c) for c in ("revenue_before", "revenue_after")]
    return both.groupBy("date").agg(*orders, *revenue).where(
        (F.col("orders_before") != F.col("orders_after"))
        | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after")))


def _differs(field: T.StructField) -> Column:
    a, b = F.col(f"a.{field.name}"), F.col(f"b.{field.name}")
    if not isinstance(field.dataType, T.DoubleType):
        return ~a.eqNullSafe(b)
    close = F.abs(a - b) <= DOUBLE_TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & ~F.coalesce(close, F.lit(False))


def table_changes(name: str, key: str, first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows added, removed or changed from ``first`` to ``second``, matched by ``key``.

    A null key matches itself. Doubles within a relative 1e-9 are equal.
    """
    a = first.withColumn("_held", F.lit(True)).alias("a")
    b = second.withColumn("_held", F.lit(True)).alias("b")
    fields = [f for f in first.schema.fields if f.name != key]
    in_both = F.col("a._held").isNotNull() & F.col("b._held").isNotNull()
    columns = F.when(in_both, F.array_compact(F.array(
        *[F.when(_differs(f), F.lit(f.name)) for f in fields])))
    change = (F.when(F.col("a._held").isNull(), "added").when(F.col("b._held").isNull(), "removed")
              .when(reduce(or_, [_differs(f) for f in fields]), "changed"))
    return (a.join(b, F.col(f"a.{key}").eqNullSafe(F.col(f"b.{key}")), "full").select(
        F.lit(name).alias("table_name"),
        F.coalesce(f"a.{key}", f"b.{key}").cast("string").alias("row_key"),
        change.alias("change"),
        F.coalesce(columns, F.array().cast("array<string>")).alias("changed_columns"),
    ).where(F.col("change").isNotNull()))
