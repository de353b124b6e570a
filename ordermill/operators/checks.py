"""The six named integrity checks of a batch and the report built from them.

Each check is a lazy one-row DataFrame ``(passed, message, <measures>)``.
The measures are single-row aggregates, combined without a join: the
one-row frames are stacked and folded with ``max``, which keeps the
comparison inside the plan and sends one row to the driver.

:func:`validate` evaluates each check on its own, so one check whose query
fails becomes a failed entry with the error text while the others still run.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.money import EXCLUDED_STATUS, is_live, round_cents

REPORT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("message", T.StringType(), True),
])

CHECK_NAMES = (
    "order_totals_row_count",
    "daily_summary_revenue_reconciles",
    "no_null_totals",
    "referential_integrity_order_items",
    "staging_clean_lte_staging_raw",
    "reporting_orders_excludes_cancelled",
)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Fold one-row aggregates with distinct columns into a single row."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in cols])


def _verdict(row: DataFrame, passed: Column, message: Column, measures: list[str]) -> DataFrame:
    return row.select(passed.alias("passed"),
                      F.when(~passed, message).alias("message"), *measures)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def order_totals_row_count(totals: DataFrame, items: DataFrame) -> DataFrame:
    """Rows of order_totals equal the distinct non-null order ids of the lines."""
    row = _one_row(
        totals.agg(F.count(F.lit(1)).alias("totals")),
        items.agg(F.count_distinct("order_id").alias("orders_with_items")))
    return _verdict(
        row, F.col("totals") == F.col("orders_with_items"),
        F.format_string("order_totals has %s rows but %s orders have items",
                        _text("totals"), _text("orders_with_items")),
        ["totals", "orders_with_items"])


def daily_revenue_reconciles(daily: DataFrame, totals: DataFrame, orders: DataFrame,
                             excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Summed daily revenue equals the summed total of live orders, both in cents."""
    live_ids = orders.where(is_live(F.col("status"), excluded_status)).select(
        F.col("id").alias("order_id"))
    live_totals = totals.join(live_ids, "order_id", "left_semi")
    row = _one_row(
        daily.agg(round_cents(F.sum("total_revenue")).alias("summary_revenue")),
        live_totals.agg(round_cents(F.sum("total")).alias("order_revenue")))
    return _verdict(
        row, F.col("summary_revenue") == F.col("order_revenue"),
        F.format_string("daily_order_summary total %s != order_totals non-cancelled total %s",
                        _text("summary_revenue"), _text("order_revenue")),
        ["summary_revenue", "order_revenue"])


def no_null_totals(totals: DataFrame) -> DataFrame:
    """No order_totals row has a null subtotal, tax or total."""
    any_null = F.col("subtotal").isNull() | F.col("tax").isNull() | F.col("total").isNull()
    row = totals.agg(F.count_if(any_null).alias("null_rows"))
    return _verdict(row, F.col("null_rows") == 0,
                    F.format_string("%s rows in order_totals have NULL values", _text("null_rows")),
                    ["null_rows"])


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line names an existing order; a null order_id counts as an orphan."""
    ids = orders.select(F.col("id").alias("order_id"))
    orphans = items.join(ids, "order_id", "left_anti")
    row = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"))
    return _verdict(row, F.col("orphan_rows") == 0,
                    F.format_string("%s order_items rows reference non-existent orders",
                                    _text("orphan_rows")),
                    ["orphan_rows"])


def clean_not_more_than_raw(raw: DataFrame, clean: DataFrame) -> DataFrame:
    row = _one_row(raw.agg(F.count(F.lit(1)).alias("raw_count")),
                   clean.agg(F.count(F.lit(1)).alias("clean_count")))
    return _verdict(row, F.col("clean_count") <= F.col("raw_count"),
                    F.format_string("staging_clean (%s) has more rows than staging_raw (%s)",
                                    _text("clean_count"), _text("raw_count")),
                    ["raw_count", "clean_count"])


def reporting_excludes_cancelled(reporting: DataFrame,
                                 excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    row = reporting.agg(
        F.count_if(F.col("order_status") == F.lit(excluded_status)).alias("cancelled_rows"))
    return _verdict(row, F.col("cancelled_rows") == 0,
                    F.format_string("reporting_orders contains %s cancelled orders",
                                    _text("cancelled_rows")),
                    ["cancelled_rows"])


def batch_checks(t: dict[str, DataFrame], excluded_status: str = EXCLUDED_STATUS
                 ) -> list[tuple[str, Callable[[], DataFrame]]]:
    """The six checks over a batch's tables, in report order, built lazily."""
    return [
        (CHECK_NAMES[0], lambda: order_totals_row_count(t["order_totals"], t["order_items"])),
        (CHECK_NAMES[1], lambda: daily_revenue_reconciles(
            t["daily_order_summary"], t["order_totals"], t["order_headers"], excluded_status)),
        (CHECK_NAMES[2], lambda: no_null_totals(t["order_totals"])),
        (CHECK_NAMES[3], lambda: orphan_order_items(t["order_items"], t["order_headers"])),
        (CHECK_NAMES[4], lambda: clean_not_more_than_raw(t["staging_raw"], t["staging_clean"])),
        (CHECK_NAMES[5], lambda: reporting_excludes_cancelled(t["reporting_orders"], excluded_status)),
    ]


def validate(spark: SparkSession, checks: list[tuple[str, Callable[[], DataFrame]]]) -> DataFrame:
    """Run each check on its own and return the report, one row per check.

    They run at the same time. A check that raises fails with the error text; the rest still run.
    """
    building = Lock()  # checks share tables that the first one to need them builds

    def outcome(build: Callable[[], DataFrame]) -> tuple[bool, str | None]:
        try:
            with building:
                verdict = build().select("passed", "message")
            row = verdict.first()
            return bool(row["passed"]), row["message"]
        except Exception as exc:  # the reason is recorded in the report
            return False, str(exc)

    with ThreadPoolExecutor(max(1, len(checks))) as pool:
        outcomes = list(pool.map(outcome, [build for _, build in checks]))
    return spark.createDataFrame([(position, name, *found) for position, ((name, _), found)
                                  in enumerate(zip(checks, outcomes), start=1)], REPORT_SCHEMA)


def summarize(report: DataFrame) -> DataFrame:
    """passed and failed counts, and the checks in position order."""
    entry = F.struct("position", "name", "passed", "message")
    return report.agg(
        F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.sort_array(F.collect_list(entry)).alias("_checks"),
    ).select("passed", "failed",
             F.transform("_checks", lambda c: F.struct(
                 c["name"].alias("name"), c["passed"].alias("passed"),
                 c["message"].alias("message"))).alias("checks"))
