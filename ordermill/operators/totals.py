"""Per-order totals and the daily revenue summary.

Lines are aggregated per order before they meet the orders table, so the
shuffle carries one partial row per order and map task instead of every
line, and a hot order can never pile up in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import (
    EXCLUDED_STATUS, TAX_RATE, cents_to_subtotal, is_live, line_cents,
    mean_value, revenue_sum, tax_of, taxed_revenue, total_of,
)


def line_sums(lines: DataFrame, *, order_col: str = "order_id") -> DataFrame:
    """Per non-null order id: line count and exact subtotal of its lines."""
    cents = line_cents(F.col("quantity"), F.col("unit_price"))
    return (
        lines.where(F.col(order_col).isNotNull())
        .groupBy(F.col(order_col).alias("order_id"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(cents).alias("_cents"))
    )


def with_tax(sums: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    sub = cents_to_subtotal(F.col("_cents"))
    return sums.select(
        "order_id",
        "line_count",
        sub.alias("subtotal"),
        tax_of(sub, tax_rate).alias("tax"),
        total_of(sub, tax_rate).alias("total"),
    )


def order_totals(orders: DataFrame, items: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    """One row per order that has lines: line_count, subtotal, tax and total.

    Every status and every matching line counts; lines of unknown or null
    orders give no row. Orders are matched with a semi join on their ids so
    a repeated header can never double an order's lines.
    """
    ids = orders.select(F.col("id").alias("order_id"))
    sums = line_sums(items).join(ids, "order_id", "left_semi")
    return with_tax(sums, tax_rate)


def daily_summary(orders: DataFrame, totals: DataFrame,
                  excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Per UTC day of created_at, over live orders that have totals."""
    live = orders.where(is_live(F.col("status"), excluded_status)).select(
        F.col("id").alias("order_id"), F.to_date("created_at").alias("date")
    )
    return summarize_days(live.join(totals.select("order_id", "total"), "order_id"))


def summarize_days(order_days: DataFrame) -> DataFrame:
    """Group (order_id, date, total) rows, one per order, into daily figures."""
    rev = revenue_sum(F.col("total"))
    n = F.count("total")
    return order_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("order_count"),
        rev.alias("total_revenue"),
        mean_value(rev, n).alias("avg_order_value"),
    )


def category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, tax_rate=TAX_RATE,
                     excluded_status: str = EXCLUDED_STATUS, period: str = "month") -> DataFrame:
    """Lines, units and taxed revenue of live orders per UTC ``period`` (month or date) and product category.

    Categories that differ only in case or in white space at their ends are one. Lines
    are summed per period and product before they meet the products, so a best seller
    brings one row a period to that join.
    """
    when = F.to_date("created_at") if period == "date" else F.trunc("created_at", period)
    dated = orders.where(is_live(F.col("status"), excluded_status)).select(
        F.col("id").alias("order_id"), when.alias(period))
    per_product = items.join(dated, "order_id").groupBy(period, "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("cents"))
    categories = products.dropDuplicates(["id"]).select(
        F.col("id").alias("product_id"),
        F.lower(F.trim("category", F.lit(" \t\r\n"))).alias("category"))
    return per_product.join(categories, "product_id", "left").groupBy(period, "category").agg(
        F.sum("lines").alias("line_count"), F.sum("units").alias("units"),
        taxed_revenue(F.sum("cents"), tax_rate).alias("revenue"))
