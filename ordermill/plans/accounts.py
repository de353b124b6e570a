"""Changing who customers are in stored tables: merging their accounts and erasing their data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import customers, totals
from ordermill.plans import batch, changes, cleansing
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root, read_inputs

MERGED = "merged_accounts"
INACTIVE_SINCE = dt.datetime(2024, 7, 1)
P = batch.BatchParams()


def merge_accounts(store: TableStore, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish the customers, order headers and reporting rows with one account for each person.

    Returns a row per account merged away: customer_id, merged_into and orders_moved.
    """
    owners = saved(customers.account_owners(tables["customers"]))
    merged = saved(customers.merged_accounts(tables["customers"], owners))
    version = store.new_version()
    folders = store.write_version(MERGED, {
        "customers": customers.remaining_customers(tables["customers"], owners, merged),
        "order_headers": customers.moved_orders(tables["order_headers"], merged)}, version)
    now, items = store.read_version(MERGED, folders), tables["order_items"]
    money = totals.order_totals(now["order_headers"], items, P.tax_rate)
    folders |= store.write_version(MERGED, {"reporting_orders": changes.reporting_rows(
        now["order_headers"], items, now["customers"], money)}, version)
    store.commit(MERGED, folders)
    moved = tables["order_headers"].join(merged, "customer_id", "left_semi").groupBy("customer_id").count()
    return merged.join(moved, "customer_id", "left").select(
        "customer_id", "merged_into", F.coalesce("count", F.lit(0)).cast("bigint").alias("orders_moved"))


def erase(store: TableStore, ids: DataFrame) -> tuple[list[tuple[str, int]], list[str]]:
    """Make the names and e-mail addresses of the customers ``ids`` unrecognizable in all tables of a cleansed batch.

    Returns the rows changed in each table, and the folders that older runs left with such
    data; ``store`` deletes only files that it wrote itself.
    """
    report = {"key": "customer_id", "name": "customer_name", "email": "customer_email"}
    holders = [("customers", cleansing.CLEANSED, "customers", {}),
               ("quarantine", cleansing.CLEANSED, "customers_quarantined", {}),
               ("reporting_orders", "staging", "reporting_orders", report)]
    counts, left = [], []
    for name, group, table, columns in holders:
        rows = store.read(group, table)
        key = columns.get("key", "id")
        counts.append((name, rows.join(ids.select(F.col("id").alias(key)), key, "left_semi").count()))
        left += store.rewrite(group, {table: customers.erased(rows, ids, **columns)})
    return counts, left


# -- jobs over a folder of input tables -----------------------------------------

def merge_customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accounts with the same e-mail address and rebuild the reporting rows."""
    return merge_accounts(TableStore(spark, output_root(spark, "accounts")), batch.order_inputs(spark, source_dir))


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a cleansed batch, then erase customers without an order since July 2024 from it."""
    store = TableStore(spark, output_root(spark, "erasure"))
    tables = read_inputs(spark, source_dir, cleansing.ORDER_TABLES)
    cleansing.cleanse_and_run(store, tables, source_dir)
    ids = saved(customers.inactive_customers(tables["customers"], tables["order_headers"], INACTIVE_SINCE))
    return spark.createDataFrame(erase(store, ids)[0], "table_name string, rows_erased bigint")
