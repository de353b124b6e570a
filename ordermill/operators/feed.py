"""The second sales channel: raw feed records staged like order lines.

Feed records arrive flattened with their order's fields, possibly delivered
twice, with order times as text in several layouts. Conforming collapses the
copies, parses the times to UTC and applies the validity default; after that
the records have the shape of ``staging_raw`` and the staging rules apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import EXCLUDED_STATUS, TAX_RATE
from ordermill.functions.times import parse_utc
from ordermill.operators.staging import HEADER_COLS, broken_rules, flag_invalid
from ordermill.operators.totals import line_sums, summarize_days, with_tax
from ordermill.sources.schemas import STAGING_RAW

# A record is late when loaded more than this long after the end of its order's UTC day.
LATENESS_HOURS = 48


def conform_records(feed: DataFrame) -> DataFrame:
    """Parse times and apply the validity default, record by record (no shuffle)."""
    return feed.select(
        *[c for c in STAGING_RAW.columns if c not in ("order_created_at", "load_ts", "is_valid")],
        parse_utc(F.col("order_created_at")).alias("order_created_at"),
        "load_ts",
        F.coalesce(F.col("is_valid"), F.lit(True)).alias("is_valid"),
    ).select(*STAGING_RAW.columns)


def collapse_copies(feed: DataFrame) -> DataFrame:
    """One row per record id; redelivered copies are identical rows."""
    return feed.dropDuplicates(["id"])


def conform_feed(feed: DataFrame) -> DataFrame:
    """Feed records in the staging_raw schema, one per id."""
    return conform_records(collapse_copies(feed))


def feed_order_totals(conformed: DataFrame, tax_rate=TAX_RATE) -> DataFrame:
    """Per non-null order_id: every record counts, valid or not."""
    return with_tax(line_sums(conformed), tax_rate)


def feed_orders(conformed: DataFrame) -> DataFrame:
    """Distinct (order_id, order_status, order_created_at) of records with an order."""
    return (conformed.where(F.col("order_id").isNotNull())
            .select("order_id", "order_status", "order_created_at").distinct())


def channel_orders(records: DataFrame) -> DataFrame:
    """One order header per non-null order_id.

    A field is the only value among the order's records, nulls aside, and null when
    they disagree.
    """
    def only(column: str):
        low, high = F.min(column), F.max(column)
        return F.when(low == high, low)

    return (records.where(F.col("order_id").isNotNull()).groupBy(F.col("order_id").alias("id"))
            .agg(only("customer_id").alias("customer_id"), only("order_status").alias("status"),
                 only("order_created_at").alias("created_at")))


def feed_daily_summary(conformed: DataFrame, totals: DataFrame,
                       excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    live = feed_orders(conformed).where(F.col("order_status") != F.lit(excluded_status))
    days = live.select("order_id", F.to_date("order_created_at").alias("date"))
    return summarize_days(days.join(totals.select("order_id", "total"), "order_id"))


def feed_reporting_orders(conformed: DataFrame, customers: DataFrame, totals: DataFrame,
                          excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Reporting rows of live channel orders with a clean record."""
    clean = flag_invalid(conformed).where(F.col("is_valid"))
    heads = (clean.where(F.col("order_status") != F.lit(excluded_status))
             .select(*HEADER_COLS).distinct())
    who = customers.select(F.col("id").alias("customer_id"),
                           F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))
    money = totals.select("order_id", "line_count", "subtotal", "tax", "total")
    return heads.join(money, "order_id").join(who, "customer_id").select(
        "order_id", "customer_id", "customer_name", "customer_email", "order_status",
        "order_created_at", "line_count", "subtotal", "tax", "total")


def quarantined_records(conformed: DataFrame) -> DataFrame:
    """Records invalid after flagging, with every reason that holds."""
    marked = conformed.withColumn("_arrived_valid", F.col("is_valid"))
    return flag_invalid(marked).where(~F.col("is_valid")).select(
        "id", "order_id", "order_item_id", "product_id", "quantity", "unit_price", "load_ts",
        broken_rules(arrived_invalid=~F.col("_arrived_valid")).alias("reasons"))


def unparsed_order_times(feed: DataFrame) -> DataFrame:
    """Records whose order time text is present but is no valid time."""
    return (collapse_copies(feed)
            .where(F.col("order_created_at").isNotNull()
                   & parse_utc(F.col("order_created_at")).isNull())
            .select("id", "order_id", "order_created_at", "load_ts"))


def lateness(order_ts: str = "order_created_at", load_ts: str = "load_ts"):
    """(order date, hours from the start of the next UTC day to the load)."""
    day = F.to_date(order_ts)
    next_day = F.date_add(day, 1).cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", next_day, F.col(load_ts)).cast("double") / 3.6e9
    return day, hours


def late_records(conformed: DataFrame, hours: int = LATENESS_HOURS) -> DataFrame:
    """Records loaded more than ``hours`` after the end of their order's UTC day."""
    day, late_by = lateness()
    return (conformed.where(F.col("order_created_at").isNotNull())
            .select("id", "order_id", day.alias("order_date"), "load_ts",
                    late_by.alias("hours_late"))
            .where(F.col("hours_late") > hours))
