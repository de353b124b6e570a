"""Jobs over the second sales channel's raw feed, each taking ``(spark, source_dir)``.

The feed arrives already flattened, with redelivered copies and order times
as text. Every job starts from the conformed feed (one row per record id,
times parsed to UTC, validity default applied), so a copy never counts
twice. The conformed feed is a narrow map after one shuffle on the record
id; the totals then shuffle once more on the order id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.ids import with_dense_id
from ordermill.operators import feed, staging
from ordermill.plans import batch
from ordermill.sources.schemas import STAGING_CLEAN
from ordermill.sources.tables import read_inputs

P = batch.BatchParams()


def raw_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_inputs(spark, source_dir, ("staging_feed",))["staging_feed"]


def conformed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.conform_feed(raw_feed(spark, source_dir))


def conform_staging_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed records in the staging_raw schema, one per record id."""
    return conformed_feed(spark, source_dir)


def feed_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel order: line count, subtotal, tax and total over its distinct records."""
    return feed.feed_order_totals(conformed_feed(spark, source_dir), P.tax_rate)


def feed_daily_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day of order time: live channel orders, revenue and mean value."""
    conformed = conformed_feed(spark, source_dir)
    totals = feed.feed_order_totals(conformed, P.tax_rate)
    return feed.feed_daily_summary(conformed, totals, P.excluded_status)


def feed_reporting_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting rows of live channel orders that keep a clean record."""
    conformed = conformed_feed(spark, source_dir)
    customers = read_inputs(spark, source_dir, ("customers",))["customers"]
    totals = feed.feed_order_totals(conformed, P.tax_rate)
    return feed.feed_reporting_orders(conformed, customers, totals, P.excluded_status)


def feed_quarantined_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invalid channel records with their reasons, published as the channel's quarantine."""
    quarantine = feed.quarantined_records(conformed_feed(spark, source_dir))
    store = batch.batch_store(spark)
    store.publish("channel_quarantine", {"channel_quarantine": quarantine},
                  {"source": source_dir})
    return store.read("channel_quarantine")


def feed_unparsed_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose order time text is present but no valid time."""
    return feed.unparsed_order_times(raw_feed(spark, source_dir))


def late_feed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records loaded more than 48 hours after the end of their order's UTC day."""
    return feed.late_records(conformed_feed(spark, source_dir))


def finish_feed_staging(raw: DataFrame, customers: DataFrame,
                        excluded_status: str = P.excluded_status,
                        tax_rate=P.tax_rate) -> dict[str, DataFrame]:
    """staging_clean and reporting_orders from the channel's flagged records.

    Flagging is one-way, so the flagged records serve as the conformed ones:
    the totals count every record of an order, valid or not.
    """
    clean = with_dense_id(staging.clean_lines(raw),
                          ["order_item_id"]).select(*STAGING_CLEAN.columns)
    totals = feed.feed_order_totals(raw, tax_rate)
    report = feed.feed_reporting_orders(raw, customers, totals, excluded_status)
    return {"staging_clean": clean, "reporting_orders": report}


def stage_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the channel feed, publish the three tables all or none, return the counts."""
    conformed = conformed_feed(spark, source_dir)
    customers = read_inputs(spark, source_dir, ("customers",))["customers"]
    result = batch.stage_and_publish(
        batch.batch_store(spark), staging.flag_invalid(conformed),
        lambda written: finish_feed_staging(written, customers),
        {"source": source_dir, **P.as_meta()}, group="channel_staging")
    return result.to_frame(spark)
