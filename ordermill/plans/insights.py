"""Analyses over the order tables, each taking ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import customers, history, profile, sales, totals
from ordermill.plans import batch
from ordermill.sources.schemas import INPUT_TABLES, ORDER_HEADER_LOG, ORDER_LINE_LOG
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root, read_inputs, read_table

P = batch.BatchParams()


def _stored(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, output_root(spark, "insights"))
    store.publish(name, {name: df}, {"source": source_dir})
    return store.read(name)


def _order_totals(tables: dict[str, DataFrame]) -> DataFrame:
    return totals.order_totals(tables["order_headers"], tables["order_items"], P.tax_rate)


def order_status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every order's status history, and count the orders in each status at the end of every logged day."""
    orders = read_inputs(spark, source_dir, ("order_headers",))["order_headers"]
    log = read_table(spark, source_dir, "order_header_log", ORDER_HEADER_LOG)
    intervals = _stored(spark, source_dir, "order_status_history", history.status_history(orders, log))
    first, last = log.agg(F.to_date(F.min("arrived_at")), F.to_date(F.max("arrived_at"))).first()
    return history.standing_by_day(intervals if first else intervals.limit(0), first, last)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first month order again in each later month, and for how much."""
    t = read_inputs(spark, source_dir, ("order_headers", "order_items"))
    return customers.retention(t["order_headers"], _order_totals(t), P.excluded_status)


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch of order values per day, and answer each month's and year's percentiles from the sketches."""
    t = read_inputs(spark, source_dir, ("order_headers", "order_items"))
    sketches = _stored(spark, source_dir, "order_value_sketches", sales.daily_sketches(
        t["order_headers"], _order_totals(t), P.excluded_status))
    month, year = F.trunc("date", "month"), F.trunc("date", "year")
    months = sketches.select(month.alias("period_start"), F.last_day("date").alias("period_end"))
    years = sketches.select(year.alias("period_start"), F.date_sub(F.add_months(year, 12), 1).alias("period_end"))
    periods = months.union(years).distinct()
    return sales.period_percentiles(sketches, periods)


def unusual_revenue_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a category's revenue is far from that of the same weekday in the weeks before."""
    t = read_inputs(spark, source_dir, ("products", "order_headers", "order_items"))
    daily = totals.category_revenue(t["order_headers"].where("created_at is not null"), t["order_items"],
                                    t["products"], P.tax_rate, P.excluded_status, "date")
    return sales.unusual_days(saved(daily))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of products that at least 20 live orders hold, with their lift over chance."""
    return sales.bought_together(batch.order_tables(spark, source_dir, P)["staging_clean"],
                                 excluded_status=P.excluded_status)


def profile_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, distinct values, skew and references of every column of the seven input tables."""
    tables = {**read_inputs(spark, source_dir, tuple(INPUT_TABLES)),
              "order_header_log": read_table(spark, source_dir, "order_header_log", ORDER_HEADER_LOG),
              "order_line_log": read_table(spark, source_dir, "order_line_log", ORDER_LINE_LOG)}
    return profile.column_profiles(tables, saved(profile.value_counts(tables)))
