"""The channel feed: conforming, totals, quarantine and lateness."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill.operators import feed
from ordermill.sources.schemas import STAGING_FEED

L = dt.datetime(2024, 3, 5, 10, 0, 0)


def _feed(spark, rows):
    return spark.createDataFrame(rows, STAGING_FEED.schema)


def test_conform_collapses_copies_and_parses(spark):
    rows = [
        (1, 10, 100, 1, 1, 2, Decimal("5.00"), "pending", "2024-03-01T23:30:00-05:00", L, None),
        (1, 10, 100, 1, 1, 2, Decimal("5.00"), "pending", "2024-03-01T23:30:00-05:00", L, None),
        (2, 10, 101, 1, 1, -1, Decimal("5.00"), "pending", "junk", L, False),
        (3, None, 102, 1, 1, 1, Decimal("0.00"), None, None, L, True),
    ]
    c = {r["id"]: r for r in feed.conform_feed(_feed(spark, rows)).collect()}
    assert sorted(c) == [1, 2, 3]
    assert c[1]["order_created_at"] == dt.datetime(2024, 3, 2, 4, 30)
    assert c[1]["is_valid"] is True and c[2]["is_valid"] is False
    assert c[2]["order_created_at"] is None
    totals = {r["order_id"]: (r["line_count"], r["subtotal"])
              for r in feed.feed_order_totals(feed.conform_feed(_feed(spark, rows))).collect()}
    # The redelivered copy counts once; invalid records still count.
    assert totals == {10: (2, Decimal("5.00"))}
    q = {r["id"]: r["reasons"] for r in feed.quarantined_records(
        feed.conform_feed(_feed(spark, rows))).collect()}
    assert q == {2: ["arrived_invalid", "quantity_not_positive"],
                 3: ["order_id_null", "unit_price_not_positive"]}
    bad = [(r["id"], r["order_created_at"]) for r in feed.unparsed_order_times(
        _feed(spark, rows)).collect()]
    assert bad == [(2, "junk")]


def test_late_records_cut_at_48_hours_after_the_day(spark):
    day_end = dt.datetime(2024, 3, 2)
    rows = [(i, 1, i, 1, 1, 1, Decimal("1.00"), "pending", "2024-03-01T12:00:00Z", load, None)
            for i, load in [(1, day_end + dt.timedelta(hours=48)),
                            (2, day_end + dt.timedelta(hours=48, seconds=1)),
                            (3, dt.datetime(2024, 3, 1, 11, 55))]]
    late = feed.late_records(feed.conform_feed(_feed(spark, rows))).collect()
    assert [(r["id"], r["order_date"], round(r["hours_late"], 6)) for r in late] == [
        (2, dt.date(2024, 3, 1), round(48 + 1 / 3600, 6))]
