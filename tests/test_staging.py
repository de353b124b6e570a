"""Staging from raw to flagged to clean to reporting rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts

from ordermill.operators import staging, totals
from ordermill.plans import batch

LOAD = dt.datetime(2025, 1, 15, 6, 30, 12, 999)


def _staged(spark, orders, items, customers=(TEST_CUSTOMER,)):
    t = frames(spark, customers, [TEST_PRODUCT], orders, items)
    ot = totals.order_totals(t["order_headers"], t["order_items"])
    params = batch.BatchParams(load_ts=LOAD)
    return t, batch.build_staging(t["order_headers"], t["order_items"], t["customers"], ot, params)


def test_hand_made_staging(spark):
    _, s = _staged(spark,
                   [(1, 1, "delivered", ts("2024-01-15 00:00:00")),
                    (2, 1, "shipped", ts("2024-01-16 00:00:00"))],
                   [(1, 1, 1, 2, money("10.00")), (2, 2, 1, 1, money("10.00")),
                    (3, 2, 1, 0, money("10.00"))])
    raw = s["staging_raw"].orderBy("id").collect()
    assert [(r["id"], r["order_item_id"], r["is_valid"]) for r in raw] == [
        (1, 1, True), (2, 2, True), (3, 3, False)]
    assert {r["load_ts"] for r in raw} == {dt.datetime(2025, 1, 15, 6, 30, 12)}
    clean = s["staging_clean"].orderBy("id").collect()
    assert [(r["id"], r["order_item_id"]) for r in clean] == [(1, 1), (2, 2)]
    rep = sorted(tuple(r) for r in s["reporting_orders"].collect())
    # Order 2 reports both its lines although only one is clean.
    assert rep == [
        (1, 1, "Test User", "test@example.com", "delivered", ts("2024-01-15 00:00:00"),
         1, Decimal("20.00"), Decimal("1.70000"), Decimal("21.70000")),
        (2, 1, "Test User", "test@example.com", "shipped", ts("2024-01-16 00:00:00"),
         2, Decimal("10.00"), Decimal("0.85000"), Decimal("10.85000")),
    ]


def test_flag_rules_and_null_values(spark):
    _, s = _staged(spark,
                   [(1, 1, "pending", ts("2024-02-01 00:00:00"))],
                   [(1, 1, 1, 1, money("-0.01")), (2, 1, 1, -3, money("1.00")),
                    (3, 1, 1, None, money("1.00")), (4, 1, 1, 1, None),
                    (5, 1, 1, 2, money("0.00")), (6, 1, 1, 1, money("2.00"))])
    flagged = {r["order_item_id"]: r["is_valid"] for r in s["staging_raw"].collect()}
    # A null quantity or price alone leaves the line valid.
    assert flagged == {1: False, 2: False, 3: True, 4: True, 5: False, 6: True}
    by_rule = {r["rule"]: r["line_count"]
               for r in staging.invalid_lines_by_rule(s["staging_raw"]).collect()}
    assert by_rule == {"order_id_null": 0, "unit_price_not_positive": 2,
                       "quantity_not_positive": 1}
    q = {r["order_item_id"]: r["broken_rules"]
         for r in staging.quarantined_lines(s["staging_raw"]).collect()}
    assert q == {1: ["unit_price_not_positive"], 2: ["quantity_not_positive"],
                 5: ["unit_price_not_positive"]}


def test_flagging_is_one_way(spark):
    raw = spark.createDataFrame(
        [(1, 1, 1, 1, 1, 1, Decimal("1.00"), "x", None, LOAD, False)],
        "id bigint, order_id bigint, order_item_id bigint, customer_id bigint, "
        "product_id bigint, quantity bigint, unit_price decimal(12,2), order_status string, "
        "order_created_at timestamp_ntz, load_ts timestamp_ntz, is_valid boolean")
    assert staging.flag_invalid(raw).first()["is_valid"] is False


def test_reporting_leaves_out_exactly_cancelled(spark):
    _, s = _staged(spark,
                   [(1, 1, "cancelled", ts("2024-01-15 00:00:00")),
                    (2, 1, "Cancelled", ts("2024-01-15 00:00:00")),
                    (3, 1, " cancelled", ts("2024-01-15 00:00:00")),
                    (4, 2, "pending", ts("2024-01-15 00:00:00"))],
                   [(n, n, 1, 1, money("1.00")) for n in range(1, 5)])
    got = {r["order_id"] for r in s["reporting_orders"].collect()}
    # Customer 2 does not exist, so order 4 has no reporting row.
    assert got == {2, 3}


def test_orders_without_and_with_only_invalid_lines(spark):
    t, s = _staged(spark,
                   [(1, 1, "pending", ts("2024-01-15 00:00:00")),
                    (2, 1, "pending", ts("2024-01-15 00:00:00")),
                    (3, 1, "pending", ts("2024-01-15 00:00:00"))],
                   [(1, 1, 1, 0, money("1.00")), (2, 1, 1, 1, money("0.00")),
                    (3, 2, 1, 1, money("1.00"))])
    none = [r["order_id"] for r in staging.orders_without_lines(
        t["order_headers"], t["order_items"]).collect()]
    assert none == [3]
    only_bad = [(r["order_id"], r["line_count"]) for r in staging.orders_only_invalid_lines(
        s["staging_raw"], t["order_headers"]).collect()]
    assert only_bad == [(1, 2)]


def test_dense_ids_continue_from_stored(spark):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "pending", ts("2024-01-15 00:00:00"))],
               [(i, 1, 1, 1, money("1.00")) for i in (50, 7, 7, 9, 1000)])
    raw = staging.staging_raw(t["order_headers"], t["order_items"], LOAD, start_id=1_000_000)
    got = sorted((r["id"], r["order_item_id"]) for r in raw.collect())
    assert got == [(1_000_001, 7), (1_000_002, 7), (1_000_003, 9), (1_000_004, 50),
                   (1_000_005, 1000)]
