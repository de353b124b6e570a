"""Keeping stored outputs right when orders change after they were computed.

The order tables and the outputs over them are stored as one group, so a reader
sees all of them before a change or all of them after it. Only the changed orders
are computed again from their lines; the daily summary is rebuilt for the days these
orders are or were on, from the stored totals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import changes, staging, totals
from ordermill.plans import batch
from ordermill.sources.schemas import ORDER_HEADER_LOG, ORDER_LINE_LOG
from ordermill.sources.shared import saved
from ordermill.sources.store import TableStore
from ordermill.sources.tables import output_root, read_table

GROUP = "order_book"
OUTPUT_KEYS = {"order_totals": "order_id", "daily_order_summary": "date", "reporting_orders": "order_id"}
P = batch.BatchParams()


def reporting_rows(orders: DataFrame, items: DataFrame, customers: DataFrame, money: DataFrame) -> DataFrame:
    """The reporting table over order tables and their order totals ``money``."""
    lines = staging.flag_invalid(staging.flatten_lines(orders, items, P.load_ts))
    return staging.reporting_orders(staging.clean_lines(lines), customers, money, P.excluded_status)


def store_outputs(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Publish the order tables with the totals, summary and reporting rows over them."""
    orders, items = tables["order_headers"], tables["order_items"]
    version = store.new_version()
    folders = store.write_version(GROUP, {
        "order_headers": orders, "order_items": items,
        "order_totals": totals.order_totals(orders, items, P.tax_rate)}, version)
    money = store.read_version(GROUP, folders)["order_totals"]
    folders |= store.write_version(GROUP, {
        "daily_order_summary": totals.daily_summary(orders, money, P.excluded_status),
        "reporting_orders": reporting_rows(orders, items, tables["customers"], money)}, version)
    store.commit(GROUP, folders)


def stored_outputs(store: TableStore) -> dict[str, DataFrame]:
    """The outputs as stored now; later changes leave these files as they are."""
    return {name: store.read(GROUP, name) for name in OUTPUT_KEYS}


def apply_changes(store: TableStore, customers: DataFrame, header_log: DataFrame,
                  line_log: DataFrame) -> None:
    """Bring the stored tables up to the logs; applying the same logs again changes nothing."""
    old = {name: store.read(GROUP, name) for name in ("order_headers", "order_items", *OUTPUT_KEYS)}
    headers = saved(changes.latest_headers(header_log))
    lines = saved(changes.logged_lines(line_log))
    corrected = old["order_items"].join(lines.select("id"), "id", "left_semi")
    touched = saved(headers.select(F.col("id").alias("order_id"))
                    .unionByName(lines.select("order_id")).unionByName(corrected.select("order_id"))
                    .where(F.col("order_id").isNotNull()).distinct())
    touched_ids = touched.select(F.col("order_id").alias("id"))

    version = store.new_version()
    folders = store.write_version(GROUP, {
        "order_headers": changes.replaced(old["order_headers"], headers),
        "order_items": changes.replaced(old["order_items"], lines)}, version)
    new = store.read_version(GROUP, folders)
    orders = new["order_headers"].join(touched_ids, "id", "left_semi")
    items = new["order_items"].join(touched, "order_id", "left_semi")

    def untouched(name: str) -> DataFrame:
        return old[name].join(touched, "order_id", "left_anti")

    folders |= store.write_version(GROUP, {"order_totals": untouched("order_totals").unionByName(
        totals.order_totals(orders, items, P.tax_rate))}, version)
    money = store.read_version(GROUP, folders)["order_totals"]

    day = F.to_date("created_at")
    days = saved(old["order_headers"].join(touched_ids, "id", "left_semi").select(day.alias("date"))
                 .unionByName(orders.select(day.alias("date"))).distinct())
    day_orders = new["order_headers"].join(days, day.eqNullSafe(days["date"]), "left_semi")
    daily = old["daily_order_summary"]
    kept_days = daily.join(days, daily["date"].eqNullSafe(days["date"]), "left_anti")
    folders |= store.write_version(GROUP, {
        "daily_order_summary": kept_days.unionByName(
            totals.daily_summary(day_orders, money, P.excluded_status)),
        "reporting_orders": untouched("reporting_orders").select(old["reporting_orders"].columns).unionByName(
            reporting_rows(orders, items, customers, money))}, version)
    store.commit(GROUP, folders)


def compare_outputs(first: dict[str, DataFrame], second: dict[str, DataFrame]) -> DataFrame:
    """Every row added, removed or changed between two stored sets of outputs."""
    return reduce(DataFrame.unionByName, [
        changes.table_changes(name, key, first[name], second[name]) for name, key in OUTPUT_KEYS.items()])


# -- jobs over a folder of input tables -----------------------------------------

def _before_and_after(spark: SparkSession, source_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    store = TableStore(spark, output_root(spark, "changes"))
    tables = batch.order_inputs(spark, source_dir)
    store_outputs(store, tables)
    before = stored_outputs(store)
    apply_changes(store, tables["customers"],
                  read_table(spark, source_dir, "order_header_log", ORDER_HEADER_LOG),
                  read_table(spark, source_dir, "order_line_log", ORDER_LINE_LOG))
    return before, stored_outputs(store)


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the order logs to the stored outputs and list each day whose figures change."""
    before, after = _before_and_after(spark, source_dir)
    return changes.restated_days(before["daily_order_summary"], after["daily_order_summary"])


def compare_batch_outputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the outputs stored before and after the order logs are applied."""
    return compare_outputs(*_before_and_after(spark, source_dir))
