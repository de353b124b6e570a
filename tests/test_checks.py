"""The six named checks, each passing and failing, and the report."""

from __future__ import annotations

from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts

from ordermill.operators import checks, totals
from ordermill.plans import batch


def _tables(spark, orders=None, items=None):
    orders = orders or [(1, 1, "delivered", ts("2024-01-15 00:00:00")),
                        (2, 1, "cancelled", ts("2024-01-16 00:00:00"))]
    items = items or [(1, 1, 1, 2, money("10.00")), (2, 2, 1, 1, money("10.00"))]
    t = frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT], orders, items)
    ot = totals.order_totals(t["order_headers"], t["order_items"])
    daily = totals.daily_summary(t["order_headers"], ot)
    staged = batch.build_staging(t["order_headers"], t["order_items"], t["customers"], ot,
                                 batch.BatchParams())
    return {**t, "order_totals": ot, "daily_order_summary": daily, **staged}


def _report(spark, t):
    return {r["name"]: (r["passed"], r["message"])
            for r in checks.validate(spark, checks.batch_checks(t)).collect()}


def test_all_checks_pass_on_good_input(spark):
    rep = _report(spark, _tables(spark))
    assert list(rep) == list(checks.CHECK_NAMES)
    assert all(p and m is None for p, m in rep.values())


def test_row_count_fails_without_totals(spark):
    t = _tables(spark)
    t["order_totals"] = t["order_totals"].limit(0)
    passed, msg = _report(spark, t)["order_totals_row_count"]
    assert not passed and msg == "order_totals has 0 rows but 2 orders have items"


def test_revenue_fails_when_a_day_is_missing(spark):
    t = _tables(spark)
    t["daily_order_summary"] = t["daily_order_summary"].limit(0)
    passed, msg = _report(spark, t)["daily_summary_revenue_reconciles"]
    assert not passed
    assert msg == "daily_order_summary total 0.00 != order_totals non-cancelled total 21.70"


def test_null_totals_and_orphans_and_cancelled_fail(spark):
    t = _tables(spark)
    from pyspark.sql import functions as F
    t["order_totals"] = t["order_totals"].withColumn(
        "tax", F.when(F.col("order_id") == 1, F.lit(None)).otherwise(F.col("tax")))
    t["order_items"] = t["order_items"].unionByName(spark.createDataFrame(
        [(9, 77, 1, 1, money("1.00")), (10, None, 1, 1, money("1.00"))], t["order_items"].schema))
    t["reporting_orders"] = t["reporting_orders"].withColumn("order_status", F.lit("cancelled"))
    rep = _report(spark, t)
    assert rep["no_null_totals"] == (False, "1 rows in order_totals have NULL values")
    # A null order_id counts as an orphan here.
    assert rep["referential_integrity_order_items"] == (
        False, "2 order_items rows reference non-existent orders")
    assert rep["reporting_orders_excludes_cancelled"] == (
        False, "reporting_orders contains 1 cancelled orders")


def test_clean_more_than_raw_fails(spark):
    t = _tables(spark)
    t["staging_clean"] = t["staging_clean"].unionByName(t["staging_clean"])
    assert _report(spark, t)["staging_clean_lte_staging_raw"] == (
        False, "staging_clean (2) has more rows than staging_raw (2)".replace("(2) has", "(4) has"))


def test_a_raising_check_is_recorded_and_the_rest_run(spark):
    t = _tables(spark)
    t["order_totals"] = t["order_totals"].drop("total")
    rep = _report(spark, t)
    assert rep["no_null_totals"][0] is False and "total" in rep["no_null_totals"][1]
    assert rep["staging_clean_lte_staging_raw"] == (True, None)


def test_summary_tallies(spark):
    t = _tables(spark)
    t["order_totals"] = t["order_totals"].limit(0)
    s = checks.summarize(checks.validate(spark, checks.batch_checks(t))).first()
    assert s["passed"] + s["failed"] == 6 and s["failed"] >= 1
    assert [c["name"] for c in s["checks"]] == list(checks.CHECK_NAMES)
