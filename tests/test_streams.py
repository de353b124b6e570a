"""Feed streams: copies collapse across restarts and nothing is written twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from order_rows import money, ts

from ordermill.operators import feed
from ordermill.sources.schemas import CUSTOMERS, STAGING_FEED
from ordermill.sources.store import TableStore
from ordermill.streaming import batch_log, orders_stream
from ordermill.streaming import feed_stream as fs

L = dt.datetime(2024, 3, 5, 10, 0, 0)


def _rows(ids, quantity=1):
    return [(i, i // 2, 100 + i, 1, 1, quantity, Decimal("2.50"), "pending",
             "2024-03-01T10:00:00Z", L, None) for i in ids]


def _land(spark, rows, path):
    spark.createDataFrame(rows, STAGING_FEED.schema).coalesce(1).write.parquet(path)


def test_restarts_equal_one_run(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _land(spark, _rows([1, 2, 3]) + _rows([9], quantity=0), f"{src}/a")
    fs.stage_feed_stream(spark, f"{src}/*", out, ck)
    # A copy of record 2 arrives after the restart, with a new record 4.
    _land(spark, _rows([2, 4]), f"{src}/b")
    fs.stage_feed_stream(spark, f"{src}/*", out, ck)
    # Restarting with nothing new changes nothing.
    fs.stage_feed_stream(spark, f"{src}/*", out, ck)
    clean = sorted(r["id"] for r in fs.staged_clean(spark, out).collect())
    assert clean == [1, 2, 3, 4]
    quarantine = [r["id"] for r in spark.read.parquet(f"{out}/quarantine").collect()]
    assert quarantine == [9]


def test_streamed_totals_equal_batch_totals(spark, tmp_path):
    src = str(tmp_path / "arrivals")
    out = str(tmp_path / "out")
    first, second = _rows([1, 2, 3, 5]), _rows([3, 4, 6, 7])
    _land(spark, first, f"{src}/a")
    fs.order_totals_stream(spark, f"{src}/*", out, str(tmp_path / "ck"))
    _land(spark, second, f"{src}/b")
    fs.order_totals_stream(spark, f"{src}/*", out, str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in fs.stored_order_totals(spark, out).collect())
    batch = feed.feed_order_totals(feed.conform_feed(
        spark.createDataFrame(first + second, STAGING_FEED.schema)))
    assert got == sorted(tuple(r) for r in batch.collect())


def _record(number, order, order_time, load_time, status="pending", customer=1, quantity=1):
    """A made-up feed record of one line at 10.00."""
    return (number, order, number, customer, 1, quantity, money("10.00"), status, order_time, ts(load_time), None)


def test_a_day_is_emitted_once_only_late_records_can_follow(spark, tmp_path):
    src, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    day = "2024-05-01T12:00:00Z"  # closes when the 4th begins

    def after(name, *records):
        _land(spark, list(records), f"{src}/{name}")
        fs.daily_revenue_stream(spark, f"{src}/*", out, str(tmp_path / "checkpoint"))
        return {str(r["date"]): r["total_revenue"] for r in fs.emitted_days(spark, out).collect()}

    assert after("a", _record(1, 1, day, "2024-05-01 13:00:00")) == {}
    assert after("b", _record(2, 1, day, "2024-05-04 00:00:00")) == {}  # exactly 48 hours is in time
    closing = _record(3, 2, "2024-05-04T01:00:00Z", "2024-05-04 01:00:00")
    late = _record(4, 1, day, "2024-05-04 02:00:00")
    assert after("c", closing, late) == {"2024-05-01": money("21.70000")}
    assert after("d", _record(5, 3, None, "2024-05-04 03:00:00")) == {"2024-05-01": money("21.70000")}
    assert spark.read.parquet(f"{out}/closed_days/batch_id=3").count() == 0
    # A file that arrives out of order brings a record loaded in time.
    assert after("e", _record(6, 5, day, "2024-05-02 00:00:00")) == {"2024-05-01": money("32.55000")}
    total = {str(r["date"]): r["order_count"] for r in fs.stored_daily_revenue(spark, out).collect()}
    assert total == {"2024-05-01": 2, "2024-05-04": 1}
    assert [r["id"] for r in spark.read.parquet(f"{out}/late_records").collect()] == [4]


def test_reporting_rows_are_replaced_when_their_order_changes(spark, tmp_path):
    src, out = str(tmp_path / "arrivals"), str(tmp_path / "out")
    day, load = "2024-05-01T12:00:00Z", "2024-05-01 13:00:00"
    people = spark.createDataFrame([(1, "Test User", "test@example.com", None)], CUSTOMERS.schema)
    landed = []

    def after(name, *records):
        landed.extend(records)
        _land(spark, list(records), f"{src}/{name}")
        fs.reporting_stream(spark, f"{src}/*", people, out, str(tmp_path / "checkpoint"))
        conformed = feed.conform_feed(spark.createDataFrame(landed, STAGING_FEED.schema))
        batch = feed.feed_reporting_orders(conformed, people, feed.feed_order_totals(conformed))
        got = sorted(map(str, fs.stored_reporting_orders(spark, out).collect()))
        assert got == sorted(map(str, batch.select(*fs.REPORTING_COLS).collect()))
        return len(got)

    assert after("a", _record(1, 1, day, load), _record(2, 2, day, load, quantity=0), _record(3, 3, day, load, "cancelled"),
                 _record(4, None, day, load), _record(5, 4, day, load, customer=9)) == 1
    # A second line, a copy, a clean line for order 2, and a second header for order 1.
    assert after("b", _record(6, 1, day, load), _record(1, 1, day, load), _record(7, 2, None, load),
                 _record(8, 1, day, load, "shipped")) == 3


def test_folded_logs_read_like_whole_ones_and_replays_change_nothing(spark, tmp_path):
    root = str(tmp_path / "log")

    def write(batch):
        rows = spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], "k long, v long")
        batch_log.write_changes(rows, root, batch, lambda log: batch_log.latest_per_key(log, ["k"]), every=2)

    for batch in (0, 1, 2, 3, 3, 4):  # batch 3 is replayed
        write(batch)
    assert batch_log.complete_batches(spark, f"{root}_folded") == [1, 3]
    log = batch_log.read_log(spark, root)
    assert {r["batch_id"] for r in log.collect()} == {3, 4}
    got = {r["k"]: r["v"] for r in batch_log.latest_per_key(log, ["k"]).collect()}
    assert got == {0: 3, 1: 4, 2: 2} | {100 + b: b for b in range(5)}


def test_late_order_changes_are_set_aside_and_a_restart_takes_up_new_files(spark, tmp_path):
    day, in_time, late = (ts(f"2024-05-{d} 00:00:00") for d in ("01", "04", "05"))  # the 4th is 48 h after
    price = money("10.00")
    source = {name: str(tmp_path / name) for name in orders_stream.STREAMED}

    def land(name, rows):  # made-up orders
        spark.createDataFrame(rows, orders_stream.STREAMED[name].schema).write.mode("append").parquet(source[name])

    def summary():
        orders_stream.order_streams(spark, source, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        found = orders_stream.stored_daily_summary(spark, str(tmp_path / "out")).collect()
        return {str(r["date"]): (r["order_count"], r["total_revenue"]) for r in found}

    land("order_headers", [(1, 1, "pending", day), (2, 1, "pending", day)])
    land("order_items", [(1, 1, 1, 1, price), (2, 2, 1, 1, price)])
    land("order_header_log", [(1, 1, 1, "cancelled", day, late), (2, 2, 1, "cancelled", day, in_time)])
    land("order_line_log", [(1, 1, 1, 5, price, late), (3, 3, 1, 2, price, late)])
    assert summary() == {"2024-05-01": (1, money("10.85000"))}
    land("order_header_log", [(3, 3, 1, "pending", late, late)])  # the order that line 3 waits for
    assert summary() == {"2024-05-01": (1, money("10.85000")), "2024-05-05": (1, money("21.70000"))}
    assert spark.read.parquet(str(tmp_path / "out/late_headers")).count() == 1
    store = TableStore(spark, str(tmp_path / "out"))
    assert [r["id"] for r in store.read("line_log", "late_lines").collect()] == [1]
