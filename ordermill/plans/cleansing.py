"""Running the batch over dirty order tables, each job taking ``(spark, source_dir)``.

Rows that break a declared constraint are set aside in tables of their own, so the
audited staging write commits over what is left. The second sales channel's orders
can be loaded into the order tables first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleansing, feed
from ordermill.plans import batch
from ordermill.sources.schemas import INPUT_TABLES
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root, read_inputs

ORDER_TABLES = ("customers", "products", "order_headers", "order_items")  # parents first
CLEANSED = "cleansed"


def cleanse(store: TableStore, tables: dict[str, DataFrame], meta: dict | None = None) -> None:
    """Publish the kept rows of each table, and the others as ``{table}_quarantined``."""
    version, folders, kept = store.new_version(), {}, {}
    for name in ORDER_TABLES:
        tested = saved(cleansing.tested_rows(INPUT_TABLES[name], tables[name], kept,
                                             "order_id" if name == "order_items" else None))
        written = store.write_version(CLEANSED, {
            name: cleansing.kept_rows(tested),
            f"{name}_quarantined": cleansing.quarantined_rows(tested)}, version)
        kept[name] = store.read_version(CLEANSED, written)[name]
        folders |= written
    store.commit(CLEANSED, folders, meta)


def cleanse_and_run(store: TableStore, tables: dict[str, DataFrame], source: str,
                    params: batch.BatchParams = batch.BatchParams()) -> DataFrame:
    """The summary of a batch over the cleansed tables, with the rows kept and set aside."""
    cleanse(store, tables, {"source": source})
    kept = {name: store.read(CLEANSED, name) for name in ORDER_TABLES}
    summary = batch.run_batch(store.spark, kept, store, params, source=source)
    counts = [("cleanse", f"{name}_{part}", store.read(CLEANSED, table).count())
              for name in ORDER_TABLES
              for part, table in (("kept", name), ("quarantined", f"{name}_quarantined"))]
    return summary.unionByName(store.spark.createDataFrame(counts, batch.SUMMARY_SCHEMA))


def load_channel(store: TableStore, tables: dict[str, DataFrame], records: DataFrame,
                 meta: dict | None = None) -> list[tuple[str, str, int]]:
    """Publish the order tables with the channel's orders and lines added; return the counts.

    Orders and lines whose ids are taken are refused, and published as
    ``refused_orders`` and ``refused_lines``.
    """
    headers, items = tables["order_headers"], tables["order_items"]
    taken_orders = headers.select("id").distinct().withColumn("refused", F.lit(True))
    orders = saved(feed.channel_orders(records).join(taken_orders, "id", "left"))
    taken_lines = items.select("id").distinct().withColumn("_taken", F.lit(True))
    refused_orders = orders.where("refused").select(F.col("id").alias("order_id"), "refused")
    lines = saved(records.select(*items.columns).join(taken_lines, "id", "left")
                  .join(refused_orders, "order_id", "left")
                  .withColumn("refused", F.coalesce("refused", "_taken")))
    new = {"order_headers": orders.where("refused is null").select(headers.columns),
           "order_items": lines.where("refused is null").select(items.columns)}
    refused = {"refused_orders": orders.where("refused").select(headers.columns),
               "refused_lines": lines.where("refused").select(items.columns)}
    store.publish("channel_load", {
        "order_headers": headers.unionByName(new["order_headers"]),
        "order_items": items.unionByName(new["order_items"]), **refused}, meta)
    return [("channel", "orders_added", new["order_headers"].count()),
            ("channel", "lines_added", new["order_items"].count()),
            ("channel", "orders_refused", refused["refused_orders"].count()),
            ("channel", "lines_refused", refused["refused_lines"].count())]


# -- jobs over a folder of input tables -----------------------------------------

def cleanse_order_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row set aside by cleansing, with the constraint it breaks."""
    store = TableStore(spark, output_root(spark, "cleansing"))
    cleanse(store, read_inputs(spark, source_dir, ORDER_TABLES), {"source": source_dir})
    return reduce(DataFrame.unionByName, [
        store.read(CLEANSED, f"{name}_quarantined").select(
            F.lit(name).alias("table_name"), "id", *cleansing.VERDICT_COLS)
        for name in ORDER_TABLES])


def cleanse_and_run_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside the rows that break a constraint and run the batch over the rest."""
    store = TableStore(spark, output_root(spark, "cleansed_batch"))
    return cleanse_and_run(store, read_inputs(spark, source_dir, ORDER_TABLES), source_dir)


def load_channel_and_run_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the channel's valid records to the order tables, then cleanse and run the batch."""
    store = TableStore(spark, output_root(spark, "channel_batch"))
    tables = read_inputs(spark, source_dir)
    records = feed.conform_feed(tables["staging_feed"]).where("is_valid")
    counts = load_channel(store, tables, records, {"source": source_dir})
    loaded = {name: store.read("channel_load", name) for name in ("order_headers", "order_items")}
    summary = cleanse_and_run(store, {**tables, **loaded}, source_dir)
    return summary.unionByName(spark.createDataFrame(counts, batch.SUMMARY_SCHEMA))
