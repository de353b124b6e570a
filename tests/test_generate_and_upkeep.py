"""Generated data laws, and upserts that must equal a full recomputation."""

from __future__ import annotations

import datetime as dt

from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts
from pyspark.sql import functions as F
from ordermill.operators import totals
from ordermill.plans import upkeep

AS_OF = dt.datetime(2025, 1, 1, 9, 30)


def _sorted(df):
    return sorted((tuple(repr(v) for v in r) for r in df.collect()))


def _orders(spark):
    rows = [(1, 1, "pending", ts("2024-11-10 10:00:00")), (2, 1, "cancelled", ts("2024-11-20 00:00:00")),
            (3, 1, "shipped", ts("2024-11-20 05:00:00")), (4, 1, "pending", ts("2024-12-03 00:00:00")),
            (5, 1, "pending", None), (6, 1, "pending", ts("2024-11-20 06:00:00"))]
    items = [(1, 1, 1, 1, money("1.00")), (2, 2, 1, 2, money("1.00")), (3, 3, 1, 3, money("1.00")),
             (4, 4, 1, 4, money("1.00")), (5, 5, 1, 5, money("1.00")), (6, 3, 1, 1, money("9.99"))]
    return frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT], rows, items)


def test_upserts_equal_full_recomputation(spark):
    t = _orders(spark)
    o, i = t["order_headers"], t["order_items"]
    stored_o = o.where(F.coalesce(F.col("created_at") < F.lit(upkeep.STORED_UNTIL), F.lit(True)))
    batch_o = o.where(F.col("created_at") >= F.lit(upkeep.RESENT_FROM))
    full = totals.order_totals(o, i)
    merged = upkeep.upsert_totals(totals.order_totals(stored_o, i), batch_o, i)
    assert _sorted(merged) == _sorted(full)
    daily_full = totals.daily_summary(o, full)
    stored_daily = totals.daily_summary(stored_o, totals.order_totals(stored_o, i))
    merged_daily = upkeep.upsert_daily(stored_daily, stored_o, batch_o, i)
    assert _sorted(merged_daily) == _sorted(daily_full)
