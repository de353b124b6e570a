"""Staging order lines: raw, flagged, clean and the reporting table.

Each step is a plain DataFrame transformation; nothing is collected. Ids are
assigned last with :func:`ordermill.functions.ids.with_dense_id`, because the
reporting table never reads them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.ids import renumbered, with_dense_id
from ordermill.functions.money import EXCLUDED_STATUS
from ordermill.sources.schemas import STAGING_CLEAN, STAGING_RAW

# The rules of the invalid-line test, in the order they are reported.
RULES = ("order_id_null", "unit_price_not_positive", "quantity_not_positive")

LINE_COLS = ["order_id", "order_item_id", "customer_id", "product_id", "quantity",
             "unit_price", "order_status", "order_created_at"]
HEADER_COLS = ["order_id", "customer_id", "order_status", "order_created_at"]


def rule_columns() -> dict[str, Column]:
    """Each rule as a predicate; null when the tested value is null."""
    return {
        "order_id_null": F.col("order_id").isNull(),
        "unit_price_not_positive": F.col("unit_price") <= 0,
        "quantity_not_positive": F.col("quantity") <= 0,
    }


def is_bad_line() -> Column:
    r = rule_columns()
    return r["order_id_null"] | r["unit_price_not_positive"] | r["quantity_not_positive"]


def load_stamp(load_ts) -> Column:
    """The load time as a whole-second TIMESTAMP_NTZ literal."""
    if isinstance(load_ts, str):
        load_ts = dt.datetime.fromisoformat(load_ts)
    return F.lit(load_ts.replace(microsecond=0, tzinfo=None)).cast("timestamp_ntz")


def flatten_lines(orders: DataFrame, items: DataFrame, load_ts) -> DataFrame:
    """Every line joined to its order, unnumbered: the body of staging_raw.

    The lines are the streamed side of the join and the order headers the
    buffered side, so an order with very many lines only ever buffers its one
    header row.
    """
    lines = items.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("id").alias("order_item_id"), "product_id", "quantity", "unit_price")
    headers = orders.select(
        F.col("id").alias("order_id"), "customer_id",
        F.col("status").alias("order_status"), F.col("created_at").alias("order_created_at"))
    return lines.join(headers, "order_id").select(
        *LINE_COLS, load_stamp(load_ts).alias("load_ts"), F.lit(True).alias("is_valid"))


def staging_raw(orders: DataFrame, items: DataFrame, load_ts, *, start_id: int = 0) -> DataFrame:
    """Flattened lines numbered 1..n (after ``start_id``) by order_item_id, all valid."""
    body = flatten_lines(orders, items, load_ts)
    return with_dense_id(body, ["order_item_id"], start=start_id).select(*STAGING_RAW.columns)


def flag_invalid(raw: DataFrame) -> DataFrame:
    """Set is_valid to false where a rule is true; a null rule leaves the row as it was."""
    return raw.withColumn(
        "is_valid", F.when(is_bad_line(), F.lit(False)).otherwise(F.col("is_valid")))


def clean_lines(flagged: DataFrame) -> DataFrame:
    """Valid rows without load_ts and is_valid, not yet numbered."""
    return flagged.where(F.col("is_valid")).select(*LINE_COLS)


def staging_clean(flagged: DataFrame, *, start_id: int = 0) -> DataFrame:
    """Valid rows without load_ts and is_valid, numbered by order_item_id."""
    return with_dense_id(clean_lines(flagged), ["order_item_id"],
                         start=start_id).select(*STAGING_CLEAN.columns)


def renumbered_clean(raw: DataFrame) -> DataFrame:
    """The same from stored staging_raw rows, whose own numbers give the order."""
    return renumbered(raw, F.col("is_valid")).select(*STAGING_CLEAN.columns)


def live_headers(clean: DataFrame, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Distinct order fields of clean lines whose status is not exactly the excluded one."""
    return clean.where(F.col("order_status") != F.lit(excluded_status)).select(*HEADER_COLS).distinct()


def reporting_orders(clean: DataFrame, customers: DataFrame, totals: DataFrame,
                     excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """One row per live order with a clean line, with its customer and stored totals.

    The distinct order headers are taken before any join, so each join sees one
    row per order; the money comes from ``totals`` and so includes flagged lines.
    """
    heads = live_headers(clean, excluded_status)
    who = customers.select(F.col("id").alias("customer_id"),
                           F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))
    money = totals.select("order_id", "line_count", "subtotal", "tax", "total")
    return heads.join(money, "order_id").join(who, "customer_id").select(
        "order_id", "customer_id", "customer_name", "customer_email", "order_status",
        "order_created_at", "line_count", "subtotal", "tax", "total")


def broken_rules(*, arrived_invalid: Column | None = None) -> Column:
    """The names of the rules a row breaks, in rule order, as ARRAY<STRING>."""
    named = [F.when(pred, F.lit(name)) for name, pred in rule_columns().items()]
    if arrived_invalid is not None:
        named.insert(0, F.when(arrived_invalid, F.lit("arrived_invalid")))
    return F.array_compact(F.array(*named))


def quarantined_lines(flagged: DataFrame) -> DataFrame:
    """Rows flagged invalid, with the rules each one breaks."""
    return flagged.where(~F.col("is_valid")).select(
        "id", "order_id", "order_item_id", "product_id", "quantity", "unit_price", "load_ts",
        broken_rules().alias("broken_rules"))


def invalid_lines_by_rule(flagged: DataFrame) -> DataFrame:
    """Rows breaking each rule, one row per rule, zeros included."""
    counts = flagged.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n)
                           for n, p in rule_columns().items()])
    return counts.unpivot([], list(RULES), "rule", "line_count")


def orders_without_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose id appears as no line's order_id."""
    with_lines = items.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("id"))
    return orders.join(with_lines, "id", "left_anti").select(
        F.col("id").alias("order_id"), "customer_id", "status", "created_at")


def orders_only_invalid_lines(flagged: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders all of whose staging rows are invalid, with their staging row count."""
    per_order = flagged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.max(F.col("is_valid").cast("int")).alias("_any_valid"))
    bad = per_order.where(F.col("_any_valid") == 0).select("order_id", "line_count")
    status = orders.select(F.col("id").alias("order_id"), "status")
    return bad.join(status, "order_id").select("order_id", "status", "line_count")


def reported_vs_clean_line_counts(reporting: DataFrame, clean: DataFrame) -> DataFrame:
    """Reported orders whose line_count differs from their number of clean lines."""
    clean_n = clean.groupBy("order_id").agg(F.count(F.lit(1)).alias("clean_line_count"))
    return (
        reporting.select("order_id", F.col("line_count").alias("reported_line_count"))
        .join(clean_n, "order_id", "left")
        .withColumn("clean_line_count", F.coalesce("clean_line_count", F.lit(0)).cast("bigint"))
        .where(F.col("reported_line_count") != F.col("clean_line_count"))
    )


def unreported_live_orders(clean: DataFrame, customers: DataFrame, reporting: DataFrame,
                           excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Live clean orders with no reporting row, and why."""
    heads = live_headers(clean, excluded_status)
    missing = heads.join(reporting.select("order_id"), "order_id", "left_anti")
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known")).distinct()
    return missing.join(known, "customer_id", "left").select(
        *HEADER_COLS,
        F.when(F.col("customer_id").isNull(), F.lit("customer_id_null"))
        .when(F.col("_known").isNull(), F.lit("customer_missing"))
        .otherwise(F.lit("totals_missing")).alias("reason"),
    )
