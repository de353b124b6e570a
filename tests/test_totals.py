"""Order totals and the daily summary on hand-made orders."""

from __future__ import annotations

from decimal import Decimal

from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts

from ordermill.operators import totals


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_order_totals_keep_cancelled_orders(spark):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "delivered", ts("2024-01-15 00:00:00")),
                (2, 1, "cancelled", ts("2024-01-16 00:00:00"))],
               [(1, 1, 1, 2, money("10.00")), (2, 1, 1, 1, money("10.00")),
                (3, 2, 1, 3, money("10.00"))])
    got = totals.order_totals(t["order_headers"], t["order_items"])
    assert _rows(got, "order_id", "line_count", "subtotal", "tax", "total") == [
        (1, 2, Decimal("30.00"), Decimal("2.55000"), Decimal("32.55000")),
        (2, 1, Decimal("30.00"), Decimal("2.55000"), Decimal("32.55000")),
    ]
    assert [f.dataType.simpleString() for f in got.schema.fields] == [
        "bigint", "bigint", "decimal(18,2)", "decimal(22,5)", "decimal(23,5)"]


def test_order_totals_edge_rows(spark):
    # A negative line lowers the subtotal; a line with a null quantity counts
    # but adds nothing; lines of unknown or null orders give no row; an order
    # without lines gives no row.
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "shipped", ts("2024-03-01 23:59:59.999000")),
                (2, 1, "pending", ts("2024-03-02 00:00:00")),
                (3, 1, "pending", None)],
               [(1, 1, 1, 5, money("10.00")), (2, 1, 1, -1, money("10.00")),
                (3, 1, 1, None, money("10.00")), (4, 99, 1, 1, money("1.00")),
                (5, None, 1, 1, money("1.00")), (6, 3, 1, 1, money("0.01"))])
    got = totals.order_totals(t["order_headers"], t["order_items"])
    assert _rows(got, "order_id", "line_count", "subtotal") == [
        (1, 3, Decimal("40.00")), (3, 1, Decimal("0.01"))]


def test_subtotal_null_when_no_line_has_both_values(spark):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "pending", ts("2024-01-01 00:00:00"))],
               [(1, 1, 1, None, money("10.00")), (2, 1, 1, 3, None)])
    got = totals.order_totals(t["order_headers"], t["order_items"]).first()
    assert got["line_count"] == 2 and got["subtotal"] is None and got["total"] is None


def test_daily_summary_leaves_out_cancelled_and_averages(spark):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "delivered", ts("2024-01-01 00:00:00")),
                (2, 1, "cancelled", ts("2024-01-01 00:00:00")),
                (3, 1, "shipped", ts("2024-01-02 00:00:00")),
                (4, 1, "pending", ts("2024-01-03 00:00:00")),
                (5, 1, "Cancelled", ts("2024-01-03 23:59:59.999999")),
                (6, 1, None, ts("2024-01-03 12:00:00"))],
               [(n, n, 1, 1, money("10.00")) for n in range(1, 7)]
               + [(7, 5, 1, 1, money("10.00"))])
    ot = totals.order_totals(t["order_headers"], t["order_items"])
    got = _rows(totals.daily_summary(t["order_headers"], ot),
                "date", "order_count", "total_revenue", "avg_order_value")
    assert [(str(d), n, r, a) for d, n, r, a in got] == [
        ("2024-01-01", 1, Decimal("10.85000"), 10.85),
        ("2024-01-02", 1, Decimal("10.85000"), 10.85),
        # 'Cancelled' differs from 'cancelled', so it is live; a null status is not.
        ("2024-01-03", 2, Decimal("32.55000"), 16.275),
    ]


def test_null_order_time_forms_its_own_day(spark):
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(1, 1, "pending", None), (2, 1, "pending", None)],
               [(1, 1, 1, 1, money("1.00")), (2, 2, 1, 2, money("1.00"))])
    ot = totals.order_totals(t["order_headers"], t["order_items"])
    row = totals.daily_summary(t["order_headers"], ot).collect()
    assert len(row) == 1 and row[0]["date"] is None and row[0]["order_count"] == 2


def test_money_sum_does_not_depend_on_partitioning(spark):
    items = [(i, i % 7 + 1, 1, (i % 5) - 1, money(f"{i % 997}.{i % 100:02d}"))
             for i in range(1, 3000)]
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT],
               [(o, 1, "pending", ts("2024-05-05 10:00:00")) for o in range(1, 8)], items)
    one = totals.order_totals(t["order_headers"], t["order_items"].coalesce(1))
    many = totals.order_totals(t["order_headers"], t["order_items"].repartition(13))
    assert _rows(one, "order_id", "subtotal", "total") == _rows(many, "order_id", "subtotal", "total")
