"""The channel feed as a stream: staging, load counts, totals, revenue and reporting rows.

Records are conformed record by record, then redelivered copies are dropped
with ``dropDuplicates`` on the record id, whose state is partitioned by id across
executors and lies on their disks, so a copy is caught however late it comes and
however many restarts lie between the two deliveries.

Every output is written by ``foreachBatch`` into the folder of its micro-batch (see
:mod:`~ordermill.streaming.batch_log`), and the checkpoint records which batches are
complete, so a restart neither loses nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermill.functions.money import EXCLUDED_STATUS, TAX_RATE, line_cents
from ordermill.operators import feed, staging
from ordermill.operators.totals import summarize_days, with_tax
from ordermill.sources.schemas import STAGING_CLEAN, STAGING_FEED
from ordermill.sources.store import TableStore
from ordermill.streaming.batch_log import (BATCH_COL, latest_per_key, read_batches, read_log, write_batch,
                                           write_changes)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
REPORTING_COLS = ["order_id", "customer_id", "customer_name", "customer_email", "order_status",
                  "order_created_at", "line_count", "subtotal", "tax", "total"]


def read_feed_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The feed files under ``path`` as a stream, with the declared schema.

    ``path`` is a folder that feed files land in, or a single feed file; the
    file source watches folders, so a file is read through its folder with a
    filter naming the file.
    """
    reader = spark.readStream.schema(STAGING_FEED.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        path = hpath.getParent().toString()
    return reader.parquet(path)


def distinct_flagged(stream: DataFrame) -> DataFrame:
    """Conformed, flagged records, each record id once over the whole stream."""
    return staging.flag_invalid(feed.conform_records(stream.dropDuplicates(["id"])))


def run_query(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def run_stateful(spark: SparkSession, writer: DataStreamWriter, wait: bool) -> StreamingQuery:
    """Run a query that keeps a state per record id, on disk rather than in executor memory.

    A checkpoint keeps the kind of state store that it was begun with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)
    return run_query(query, wait)


def stage_feed_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str, *,
                      max_files: int | None = None, available_now: bool = True,
                      wait: bool = True) -> StreamingQuery:
    """Append clean records to ``{out_root}/clean`` and invalid ones to ``quarantine``."""
    clean_cols = list(STAGING_CLEAN.columns)
    quarantine_cols = clean_cols + ["load_ts"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("is_valid")).select(*clean_cols),
                     f"{out_root}/clean", batch_id)
        write_batch(batch.where(~F.col("is_valid")).select(*quarantine_cols),
                     f"{out_root}/quarantine", batch_id)
        batch.unpersist()

    stream = distinct_flagged(read_feed_stream(spark, source, max_files))
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return run_stateful(spark, writer, wait)


def staged_clean(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/clean", STAGING_CLEAN.schema)


def load_counts_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str, *,
                       max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Per UTC load date: distinct records, and how many are clean and invalid.

    The aggregation runs in complete mode; its result has one row per load
    date, so each batch publishes the small table whole and readers never meet half of it.
    """
    store = TableStore(spark, out_root)
    counts = (distinct_flagged(read_feed_stream(spark, source, max_files))
              .groupBy(F.to_date("load_ts").alias("load_date"))
              .agg(F.count(F.lit(1)).alias("raw_count"),
                   F.count_if(~F.col("is_valid")).alias("invalid_count")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        clean = (F.col("raw_count") - F.col("invalid_count")).alias("clean_count")
        store.publish("load_counts", {"load_counts": batch.select("load_date", "raw_count", clean, "invalid_count")})

    writer = (counts.writeStream.outputMode("complete").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return run_stateful(spark, writer, wait)


def stored_load_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return TableStore(spark, out_root).read("load_counts")


def order_totals_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str, *,
                        max_files: int | None = None, tax_rate=TAX_RATE,
                        wait: bool = True) -> StreamingQuery:
    """Per channel order: line count and subtotal, updated as records arrive.

    The running sums live in the state store; in update mode each batch
    emits only the orders it changed, which replace their rows in the stored table.
    """
    sums = (feed.conform_records(read_feed_stream(spark, source, max_files)
                                 .dropDuplicates(["id"]))
            .where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("_cents")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_changes(with_tax(batch, tax_rate), f"{out_root}/order_totals", batch_id,
                      lambda log: latest_per_key(log, ["order_id"]))

    writer = (sums.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return run_stateful(spark, writer, wait)


def stored_order_totals(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_per_key(read_log(spark, f"{out_root}/order_totals"), ["order_id"]).select(
        "order_id", "line_count", "subtotal", "tax", "total")


ORDER_DAY = ["order_id", "order_status", "order_created_at"]


def fold_sums(log: DataFrame) -> DataFrame:
    """Sums per order from the partial sums of each batch.

    Rows are arranged by order time, so that a reader of a few days skips most files.
    """
    return log.groupBy(*ORDER_DAY).agg(F.sum("line_count").alias("line_count"), F.sum("_cents").alias("_cents"))


def revenue_of(sums: DataFrame, tax_rate, excluded_status: str) -> DataFrame:
    # with_tax names its key order_id; the three keys travel in one struct.
    totals = with_tax(fold_sums(sums).select(F.struct(*ORDER_DAY).alias("order_id"), "line_count", "_cents"),
                      tax_rate).select(F.col("order_id.*"), "total")
    live = totals.where(F.col("order_status") != F.lit(excluded_status))
    return summarize_days(live.select(F.to_date("order_created_at").alias("date"), "total"))


def daily_revenue_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                         *, hours: int = feed.LATENESS_HOURS, tax_rate=TAX_RATE,
                         excluded_status: str = EXCLUDED_STATUS, max_files: int | None = None,
                         wait: bool = True) -> StreamingQuery:
    """Emit each day's revenue once records of that day can only be late.

    A record is late when loaded more than ``hours`` after the end of its
    order's UTC day; lateness is a property of the record alone, so it is
    decided without state. Late records go to a side table. A day closes when a
    record loaded after its last hour has been seen. Should a file arrive out of
    order and still bring a record in time for a closed day, the day's row is emitted again.
    """
    conformed = feed.conform_records(read_feed_stream(spark, source, max_files)
                                     .dropDuplicates(["id"]))
    day, late_by = feed.lateness()
    marked = conformed.select("*", day.alias("order_date"), late_by.alias("hours_late"))
    sums, loads = f"{out_root}/order_sums", f"{out_root}/day_loads"
    in_time = (F.col("hours_late") <= hours) & F.col("order_id").isNotNull()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where(F.col("hours_late") > hours)
                     .select("id", "order_id", "order_date", "load_ts", "hours_late"),
                     f"{out_root}/late_records", batch_id)
        cents = line_cents(F.col("quantity"), F.col("unit_price"))
        write_changes(batch.where(in_time).groupBy(*ORDER_DAY).agg(
            F.count(F.lit(1)).alias("line_count"), F.sum(cents).alias("_cents")),
            sums, batch_id, lambda log: fold_sums(log).repartitionByRange("order_created_at"))
        # One row a day: the newest load, and the newest batch with a record in time.
        write_changes(batch.groupBy("order_date").agg(
            F.max("load_ts").alias("loaded"), F.max(F.when(in_time, F.lit(batch_id))).alias("changed")),
            loads, batch_id, lambda log: log.groupBy("order_date").agg(
                F.max("loaded").alias("loaded"), F.max("changed").alias("changed")))
        batch.unpersist()
        write_batch(closed_days(batch.sparkSession, batch_id), f"{out_root}/closed_days", batch_id)

    def closed_days(session: SparkSession, batch_id: int) -> DataFrame:
        """Revenue of the days that closed with this batch, or were closed and changed by it."""
        log = read_log(session, loads, batch_id)
        earlier = F.when(F.col(BATCH_COL) < batch_id, F.col("loaded"))
        now, before = log.agg(F.max("loaded").cast("string"), F.max(earlier).cast("string")).first()
        at = lambda time: F.lit(time).cast("timestamp_ntz")
        closes = F.date_add("order_date", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(hours))
        news = (F.col("changed") == batch_id) | F.lit(before is None) | (closes >= at(before))
        days = (log.groupBy("order_date").agg(F.max("changed").alias("changed"))
                .where(F.col("changed").isNotNull() & (closes < at(now)) & news)
                .select(F.col("order_date").alias("date")))
        first = days.agg(F.min("date").cast("string")).first()[0]
        recent = read_log(session, sums, batch_id).where(F.col("order_created_at") >= at(first))
        wanted = recent.join(days, F.to_date("order_created_at") == F.col("date"), "left_semi")
        return revenue_of(wanted, tax_rate, excluded_status)

    writer = (marked.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return run_stateful(spark, writer, wait)


def emitted_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The revenue rows of closed days, each as last emitted."""
    return latest_per_key(read_log(spark, f"{out_root}/closed_days"), ["date"])


def stored_daily_revenue(spark: SparkSession, out_root: str, tax_rate=TAX_RATE,
                         excluded_status: str = EXCLUDED_STATUS) -> DataFrame:
    """Daily revenue of live orders over all records so far, days still open included."""
    return revenue_of(read_log(spark, f"{out_root}/order_sums"), tax_rate, excluded_status)


def reporting_stream(spark: SparkSession, source: str, customers: DataFrame, out_root: str, checkpoint: str, *,
                     tax_rate=TAX_RATE, excluded_status: str = EXCLUDED_STATUS,
                     max_files: int | None = None, wait: bool = True) -> StreamingQuery:
    """Keep a table of reporting rows: those of every order that a batch changes are replaced.

    The state holds each order's sums over all its records and the distinct
    headers of its clean live ones, of which there is normally one.
    """
    header = F.struct(*[c for c in staging.HEADER_COLS if c != "order_id"])
    reported = F.col("is_valid") & (F.col("order_status") != F.lit(excluded_status))
    orders = (distinct_flagged(read_feed_stream(spark, source, max_files))
              .where(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.sum(line_cents(F.col("quantity"), F.col("unit_price"))).alias("_cents"),
                   F.collect_set(F.when(reported, header)).alias("headers")))
    who = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
                           F.col("email").alias("customer_email"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        heads = batch.select("order_id", F.explode("headers").alias("header")).select("order_id", "header.*")
        rows = heads.join(with_tax(batch, tax_rate), "order_id").join(who, "customer_id").select(*REPORTING_COLS)
        write_changes(rows, f"{out_root}/reporting_orders", batch_id,
                      lambda log: latest_per_key(log, staging.HEADER_COLS))
        batch.unpersist()

    writer = (orders.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return run_stateful(spark, writer, wait)


def stored_reporting_orders(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_per_key(read_log(spark, f"{out_root}/reporting_orders"), staging.HEADER_COLS).select(*REPORTING_COLS)
