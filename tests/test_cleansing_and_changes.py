"""Cleansed runs, channel loads, logged order changes and scheduled runs over small tables.

All customers, orders and log records here are made up for the tests.
"""

from __future__ import annotations

import pytest
from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts
from pyspark.sql import functions as F

from ordermill.operators import cleansing as tested, totals
from ordermill.plans import changes, cleansing
from ordermill.sources.schemas import ORDER_HEADER_LOG, ORDER_ITEMS, ORDER_LINE_LOG, STAGING_RAW
from ordermill.sources.store import TableStore

DAY = ts("2024-05-01 10:00:00")
SAME_EMAIL = (2, "Second User", "test@example.com", DAY)
NO_NAME = (3, None, "third@example.com", DAY)
LINE = (1, 1, 1, 2, money("3.00"))


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def dirty(spark):
    """Order 2 falls with its customer, line 2 with order 2; line 1 is stored twice."""
    return frames(spark, [TEST_CUSTOMER, SAME_EMAIL, NO_NAME], [TEST_PRODUCT, TEST_PRODUCT],
                  [(1, 1, "pending", DAY), (2, 2, "shipped", DAY), (3, 1, None, DAY)],
                  [LINE, LINE, (2, 2, 1, 1, money("1.00")), (3, 1, 9, 1, money("1.00")),
                   (4, 1, 1, None, None), (5, 1, 1, 0, money("1.00"))])


def test_cleansing_follows_references_and_finds_nothing_the_second_time(spark, dirty, tmp_path):
    store = TableStore(spark, str(tmp_path))
    cleansing.cleanse(store, dirty)
    found = {(name, r["id"]): (r["constraint"], r["column_name"]) for name in cleansing.ORDER_TABLES
             for r in store.read("cleansed", f"{name}_quarantined").collect()}
    assert found == {
        ("customers", 2): ("unique", "email"), ("customers", 3): ("not_null", "name"),
        ("order_headers", 2): ("foreign_key", "customer_id"), ("order_headers", 3): ("not_null", "status"),
        ("order_items", 2): ("foreign_key", "order_id"), ("order_items", 3): ("foreign_key", "product_id"),
        ("order_items", 4): ("not_null", "quantity")}
    kept = {name: store.read("cleansed", name) for name in cleansing.ORDER_TABLES}
    assert sorted(r["id"] for r in kept["order_items"].collect()) == [1, 5]
    again = TableStore(spark, str(tmp_path / "again"))
    cleansing.cleanse(again, kept)
    assert not any(again.read("cleansed", f"{n}_quarantined").count() for n in cleansing.ORDER_TABLES)


def test_cleansed_batch_commits_and_a_rerun_gives_the_same(spark, dirty, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = cleansing.cleanse_and_run(store, dirty, "dirty")
    got = {(r["step"], r["metric"]): r["value"] for r in first.collect()}
    assert got["stage", "committed"] == 1 and got["validate", "passed"] == 6 and got["validate", "failed"] == 0
    assert got["stage", "raw_count"] == got["cleanse", "order_items_kept"] == 2
    assert rows(cleansing.cleanse_and_run(store, dirty, "dirty")) == rows(first)


def test_channel_load_refuses_ids_that_are_taken(spark, dirty, tmp_path):
    def record(i, order, customer=1):
        return (i, order, i, customer, 1, 1, money("1.00"), "pending", DAY, DAY, True)

    records = spark.createDataFrame(
        [record(10, 1), record(11, 7), record(12, 7, 2), record(5, 8), record(13, None)], STAGING_RAW.schema)
    store = TableStore(spark, str(tmp_path))
    counts = {metric: n for _, metric, n in cleansing.load_channel(store, dirty, records)}
    assert counts == {"orders_added": 2, "lines_added": 3, "orders_refused": 1, "lines_refused": 2}
    order = store.read("channel_load", "order_headers").where("id = 7").first()
    assert order["customer_id"] is None and order["status"] == "pending"  # its records name two customers


def test_logged_changes_equal_a_full_computation_and_apply_once(spark, tmp_path):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "pending", DAY), (2, 1, "pending", DAY), (3, 1, "pending", None)],
               [LINE, (2, 2, 1, 1, money("5.00")), (3, 3, 1, 1, money("7.00"))])
    late = ts("2024-06-01 00:00:00")
    header_log = spark.createDataFrame(
        [(1, 1, 1, "shipped", DAY, late), (2, 1, 1, "cancelled", DAY, late), (2, 1, 1, "cancelled", DAY, late),
         (3, 4, 1, "pending", late, late), (4, None, 1, "pending", late, late)], ORDER_HEADER_LOG.schema)
    line_log = spark.createDataFrame(  # line 3 moves from order 3 to the new order 4
        [(3, 4, 1, 2, money("7.00"), late), (9, None, 1, 1, money("1.00"), late)], ORDER_LINE_LOG.schema)
    store = TableStore(spark, str(tmp_path))
    changes.store_outputs(store, t)
    before = changes.stored_outputs(store)
    changes.apply_changes(store, t["customers"], header_log, line_log)
    after = changes.stored_outputs(store)

    now = {n: store.read("order_book", n) for n in ("order_headers", "order_items")}
    assert {r["id"]: r["status"] for r in now["order_headers"].collect()} == {
        1: "cancelled", 2: "pending", 3: "pending", 4: "pending"}
    whole = TableStore(spark, str(tmp_path / "whole"))
    changes.store_outputs(whole, {**t, **now})
    for name, df in changes.stored_outputs(whole).items():
        assert rows(after[name].select(df.columns)) == rows(df)

    diff = changes.compare_outputs(before, after)
    swapped = changes.compare_outputs(after, before)
    turned = F.expr("decode(change, 'added', 'removed', 'removed', 'added', change)")
    assert rows(diff) == rows(swapped.withColumn("change", turned))
    assert ("daily_order_summary", None, "removed") in {tuple(r)[:3] for r in diff.collect()}
    changes.apply_changes(store, t["customers"], header_log, line_log)
    assert changes.compare_outputs(after, changes.stored_outputs(store)).count() == 0


def test_category_revenue_sums_to_the_daily_summary(spark, dirty):
    orders, items = dirty["order_headers"], dirty["order_items"]
    got = totals.category_revenue(orders, items, dirty["products"])
    daily = totals.daily_summary(orders, totals.order_totals(orders, items))
    assert got.agg(F.sum("revenue")).first()[0] == daily.agg(F.sum("total_revenue")).first()[0]
    assert {r["category"] for r in got.collect()} == {"electronics", None}


def test_lines_are_shuffled_once_for_copies_and_orders(spark, dirty):
    kept = {name: dirty[name] for name in ("order_headers", "products")}
    plain, once = (tested.tested_rows(ORDER_ITEMS, dirty["order_items"], kept, together)
                   for together in (None, "order_id"))
    assert rows(once) == rows(plain)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [df.select("*")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
                    for df in (plain, once)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffles[1] == shuffles[0] - 1
