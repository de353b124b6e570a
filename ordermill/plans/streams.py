"""Streaming jobs over the channel feed, each taking ``(spark, source_dir)``.

Each job streams ``staging_feed`` from ``source_dir`` and keeps its
checkpoint and outputs under the session's output location, in a folder
named after the job and the source. Running a job again is a restart: it
resumes from the checkpoint, picks up only files it has not seen, and
returns the outputs as they then stand. ``max_files`` limits the files of one
micro-batch, so that a long backlog is worked off in steps; nothing is left out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.tables import output_root, read_inputs, table_path
from ordermill.streaming import feed_stream as fs
from ordermill.streaming import orders_stream


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    tag = hashlib.sha256(source.encode()).hexdigest()[:16]
    return output_root(spark, "streams", job, tag)


def stream_stage_feed(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Clean channel records, each record id once; invalid ones go to quarantine."""
    home = stream_home(spark, "stage_feed", source_dir)
    fs.stage_feed_stream(spark, table_path(source_dir, "staging_feed"), f"{home}/out",
                         f"{home}/checkpoint", max_files=max_files)
    return fs.staged_clean(spark, f"{home}/out")


def stream_feed_load_counts(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Per UTC load date: distinct records loaded, clean and invalid."""
    home = stream_home(spark, "feed_load_counts", source_dir)
    fs.load_counts_stream(spark, table_path(source_dir, "staging_feed"), f"{home}/out",
                          f"{home}/checkpoint", max_files=max_files)
    return fs.stored_load_counts(spark, f"{home}/out")


def stream_feed_order_totals(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Per channel order totals kept current as records arrive, late ones included."""
    home = stream_home(spark, "feed_order_totals", source_dir)
    fs.order_totals_stream(spark, table_path(source_dir, "staging_feed"), f"{home}/out",
                           f"{home}/checkpoint", max_files=max_files)
    return fs.stored_order_totals(spark, f"{home}/out")


def stream_feed_daily_revenue(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily revenue of live channel orders, leaving out records that arrive too late."""
    home = stream_home(spark, "feed_daily_revenue", source_dir)
    fs.daily_revenue_stream(spark, table_path(source_dir, "staging_feed"), f"{home}/out",
                            f"{home}/checkpoint", max_files=max_files)
    return fs.stored_daily_revenue(spark, f"{home}/out")


def stream_feed_reporting_orders(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """The channel's reporting rows as they stand after the arrived records."""
    home = stream_home(spark, "feed_reporting_orders", source_dir)
    customers = read_inputs(spark, source_dir, ("customers",))["customers"]
    fs.reporting_stream(spark, table_path(source_dir, "staging_feed"), customers, f"{home}/out",
                        f"{home}/checkpoint", max_files=max_files)
    return fs.stored_reporting_orders(spark, f"{home}/out")


def stream_daily_order_summary(spark: SparkSession, source_dir: str, max_files: int | None = None) -> DataFrame:
    """Daily summary of live orders from headers, lines and their logs read as streams.

    Log records that arrive more than 48 hours after their order's day are set aside.
    """
    home = stream_home(spark, "daily_order_summary", source_dir)
    paths = {name: table_path(source_dir, name) for name in orders_stream.STREAMED}
    orders_stream.order_streams(spark, paths, f"{home}/out", f"{home}/checkpoint", max_files=max_files)
    return orders_stream.stored_daily_summary(spark, f"{home}/out")
