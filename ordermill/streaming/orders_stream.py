"""The daily summary kept current from order headers, order lines and their logs as streams.

Four streams land their records in folders named by batch id, so a replayed batch
replaces its own output. None of them keeps state: copies and older versions of a record
are settled when the summary is read, which also makes it independent of whether a line
or its header arrives first.

A log record is late when it arrives more than 48 hours after the end of its order's UTC
day. Late records change nothing and are kept in tables of their own. A header record is
judged by its own order time as it arrives. A line has no time of its own, so it is judged
by its order's header when the summary is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import EXCLUDED_STATUS, TAX_RATE
from ordermill.operators import changes, totals
from ordermill.operators.feed import LATENESS_HOURS, lateness
from ordermill.sources.schemas import ORDER_HEADER_LOG, ORDER_ITEMS, ORDER_LINE_LOG, ORDERS
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.streaming.batch_log import read_batches, write_batch
from ordermill.streaming.feed_stream import run_query

STREAMED = {spec.name: spec for spec in (ORDERS, ORDER_HEADER_LOG, ORDER_ITEMS, ORDER_LINE_LOG)}


def _read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def _late(order_time: str, hours: int):
    """Whether a record arrived too late; never null, and false without an order time."""
    return F.coalesce(lateness(order_time, "arrived_at")[1] > hours, F.lit(False))


def order_streams(spark: SparkSession, paths: dict[str, str], out_root: str, checkpoint: str, *,
                  hours: int = LATENESS_HOURS, max_files: int | None = None, wait: bool = True) -> None:
    """Run the streams until the data present has been read.

    ``paths`` holds the location of each table in ``STREAMED``; ``max_files`` limits the
    files of one micro-batch.
    """
    def sink_of(name: str):
        def sink(batch: DataFrame, batch_id: int) -> None:
            if name == ORDER_HEADER_LOG.name:
                late = _late("created_at", hours)
                write_batch(batch.where(late), f"{out_root}/late_headers", batch_id)
                batch = batch.where(~late & F.col("created_at").isNotNull())
            write_batch(batch, f"{out_root}/{name}", batch_id)
        return sink

    queries = [
        _read_stream(spark, paths[name], spec.schema, max_files).writeStream.foreachBatch(sink_of(name))
        .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
        for name, spec in STREAMED.items()]
    for query in queries:
        run_query(query, wait)


def stored_daily_summary(spark: SparkSession, out_root: str, *, hours: int = LATENESS_HOURS,
                         tax_rate=TAX_RATE, excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """The summary over all records that have arrived; late lines are published as ``late_lines``."""
    landed = {name: read_batches(spark, f"{out_root}/{name}", spec.schema) for name, spec in STREAMED.items()}
    headers = changes.replaced(landed["order_headers"], changes.latest_headers(landed["order_header_log"]))
    times = headers.select(F.col("id").alias("order_id"), F.col("created_at").alias("_order_time"))
    log = saved(landed["order_line_log"].dropDuplicates(["id"]).join(times, "order_id", "left"))
    columns = ORDER_LINE_LOG.columns
    store = TableStore(spark, out_root)
    late = _late("_order_time", hours)
    store.publish("line_log", {"late_lines": log.where(late).select(columns),
                               "lines": log.where(~late).select(columns)})
    items = changes.replaced(landed["order_items"], store.read("line_log", "lines").drop("arrived_at"))
    return totals.daily_summary(headers, totals.order_totals(headers, items, tax_rate), excluded_status)
