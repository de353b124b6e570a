"""Analyses and account changes against reference SQL, laws and small tables."""

from __future__ import annotations

import itertools

import pytest
from order_rows import frames, money, ts
from pyspark.sql import functions as F
from sql_rows import comparable

from ordermill.operators import customers, history, profile, sales
from ordermill.plans import accounts, cleansing, insights, insights_sql
from ordermill.sources.schemas import INPUT_TABLES, ORDER_HEADER_LOG, ORDER_LINE_LOG
from ordermill.sources.store import TableStore

PROFILED = {s.name: [(f.name, f.dataType.typeName() == "long") for f in s.schema.fields]
            for s in (*INPUT_TABLES.values(), ORDER_HEADER_LOG, ORDER_LINE_LOG)}
JOBS = {
    "order_status_by_day": (insights.order_status_by_day, insights_sql.ORDER_STATUS_BY_DAY_SQL),
    "customer_retention": (insights.customer_retention, insights_sql.CUSTOMER_RETENTION_SQL),
    "unusual_revenue_days": (insights.unusual_revenue_days, insights_sql.UNUSUAL_REVENUE_DAYS_SQL),
    "profile_source_tables": (insights.profile_source_tables, insights_sql.profile_sql(PROFILED)),
    "merge_customer_accounts": (accounts.merge_customer_accounts, insights_sql.MERGE_CUSTOMER_ACCOUNTS_SQL),
    "products_bought_together": (insights.products_bought_together, insights_sql.FREQUENT_PAIRS_AND_TRIPLES_SQL),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_analysis_equals_sql(spark, out_dir, source_sql, name):
    folder, con = source_sql
    job, sql = JOBS[name]
    assert comparable(job(spark, folder).collect()) == comparable(con.execute(sql).fetchall())


def test_percentiles_stay_within_their_error(spark, out_dir, source_sql):
    folder, con = source_sql
    values = con.execute(f"""
        SELECT CAST(o.created_at AS DATE), t.total FROM order_headers o JOIN ({insights_sql.ORDER_TOTALS_SQL}) t
        ON t.order_id = o.id WHERE o.status <> 'cancelled' AND created_at IS NOT NULL AND total IS NOT NULL""").fetchall()
    found = insights.order_value_percentiles(spark, folder).collect()
    assert len({r["period_start"] for r in found}) == len({(d.year, d.month) for d, _ in values})
    for row in found:
        inside = [v for d, v in values if row["period_start"] <= d <= row["period_end"]]
        assert row["order_count"] == len(inside) and row["p50"] <= row["p90"] <= row["p99"]
        for name, p in sales.PERCENTILES.items():
            assert sum(v < row[name] for v in inside) <= (p + 0.01) * len(inside)
            assert sum(v <= row[name] for v in inside) >= (p - 0.01) * len(inside)


def test_sets_of_any_size_equal_brute_force(spark):
    baskets = [{1, 2, 3, 4, 5}, {1, 2, 3, 4}, {1, 2, 3, 4, 9}, {1, 2}, {5, 6}, {7}, {1, 5}]
    lines = [(order, item, "new") for order, basket in enumerate(baskets) for item in [*basket, min(basket)]]
    lines += [(90, None, "new"), (91, 1, "cancelled"), (92, 1, None)]
    clean = spark.createDataFrame(lines, "order_id long, product_id long, order_status string")
    want = {}
    for size in range(2, 6):
        for group in itertools.combinations(range(1, 10), size):
            held = sum(set(group) <= b for b in baskets)
            if held >= 2:
                chance = 1.0
                for item in group:
                    chance *= sum(item in b for b in baskets) / len(baskets)
                want[group] = (held, pytest.approx(held / len(baskets) / chance))
    got = {tuple(r["product_ids"]): (r["order_count"], r["lift"]) for r in sales.bought_together(clean, 2).collect()}
    assert got == want and (1, 2, 3, 4) in got
    assert sales.bought_together(clean.limit(0), 2).collect() == []


def test_sets_grow_as_rows_and_only_from_frequent_ones(spark):
    rare = [(order, [100 * order + i for i in range(40)]) for order in range(50)]
    baskets = spark.createDataFrame([*rare, *[(90 + i, [3, 1, 2]) for i in range(3)], (99, [1, 2])], "order_id long, items array<long>")
    found = {tuple(r["items"]): r["freq"] for r in sales.frequent_sets(baskets, 3).collect()}
    # Orders 0 and 99 hold products 1 and 2 as well.
    assert found == {(1,): 5, (2,): 5, (3,): 4, (1, 2): 5, (1, 3): 4, (2, 3): 4, (1, 2, 3): 4}


def test_status_history_of_records_in_one_second_and_copies(spark):
    orders = spark.createDataFrame([(1, "new"), (2, None)], "id long, status string")
    log = spark.createDataFrame(
        [(5, 1, "sent", ts("2025-01-02 10:00:00")), (4, 1, "paid", ts("2025-01-02 10:00:00")),
         (5, 1, "sent", ts("2025-01-02 10:00:00")), (6, 3, "new", ts("2025-01-03 00:00:00")),
         (7, None, "lost", ts("2025-01-04 23:59:59"))], "id long, order_id long, status string, arrived_at timestamp_ntz")
    intervals = history.status_history(orders, log)
    assert {(r[0], r[1]) for r in intervals.collect()} == {(1, "new"), (1, "sent"), (2, None), (3, "new")}
    days = history.standing_by_day(intervals, *log.agg(F.to_date(F.min("arrived_at")), F.to_date(F.max("arrived_at"))).first())
    assert {(r[0].day, r[1], r[2]) for r in days.collect()} == {
        *((d, "sent", 1) for d in (2, 3, 4)), *((d, None, 1) for d in (2, 3, 4)), (3, "new", 1), (4, "new", 1)}


def test_profile_of_empty_tables_and_null_columns(spark):
    tables = {"a": spark.createDataFrame([(None, "x"), (None, "X")], "id long, t string"),
              "b": spark.createDataFrame([], "id long, t string")}
    found = {(r[0], r[1]): tuple(r)[2:] for r in profile.column_profiles(tables, profile.value_counts(tables)).collect()}
    assert found == {("a", "id"): (2, 2, 0, 0, None, None), ("a", "t"): (2, 0, 2, 1, None, None),
                     ("b", "id"): (0, 0, 0, 0, None, None), ("b", "t"): (0, 0, 0, 0, None, None)}


def test_profiled_values_travel_without_the_names_of_their_columns(spark):
    counts = profile.value_counts({"a": spark.createDataFrame([(7, "x"), (7, None)], "id long, t string")})
    assert sorted(map(tuple, counts.collect()), key=repr) == [
        ("a", "id", "7", 7, 2), ("a", "t", "x", None, 1), ("a", "t", None, None, 1)]
    assert "hashpartitioning(table_name" not in counts._jdf.queryExecution().executedPlan().toString()


# People made up for the test.
PEOPLE = [(1, None, " ann@x.org", ts("2024-01-01 00:00:00")), (2, "Ann", "ANN@x.org\n", None),
          (3, "Anna", "ann@x.org", None), (4, "Bo", " ", None), (5, "Bo", None, None), (6, "Cy", "cy@x.org", None)]


def test_merging_keeps_one_account_and_fills_its_gaps(spark, tmp_path):
    orders = [(i, i % 7, "new", ts("2024-05-01 10:00:00")) for i in range(1, 15)]
    t = frames(spark, PEOPLE, [], orders, [(i, i, 1, 1, money("2.00")) for i in range(1, 15)])
    store = TableStore(spark, str(tmp_path))
    assert sorted(map(tuple, accounts.merge_accounts(store, t).collect())) == [(2, 1, 2), (3, 1, 2)]
    kept = {r["id"]: r["name"] for r in store.read(accounts.MERGED, "customers").collect()}
    assert kept == {1: "Ann", 4: "Bo", 5: "Bo", 6: "Cy"}
    owners = {r["order_id"]: r["customer_id"] for r in store.read(accounts.MERGED, "reporting_orders").collect()}
    assert owners == {i: 1 if i % 7 in (2, 3) else i % 7 for i in range(1, 15) if i % 7}
    again = {**t, "customers": store.read(accounts.MERGED, "customers"), "order_headers": store.read(accounts.MERGED, "order_headers")}
    assert accounts.merge_accounts(store, again).collect() == []


def test_erased_customers_leave_no_trace_in_stored_files(spark, tmp_path):
    people = [(i, f"Person {i}", f"p{i}@x.org", ts("2024-01-01 00:00:00")) for i in (1, 2, 3)] + [
        (4, None, "p4@x.org", ts("2024-01-01 00:00:00"))]
    orders = [(i, i, "new", ts(f"2024-0{9 if i == 3 else 2}-01 10:00:00")) for i in (1, 2, 3)]
    t = frames(spark, people, [(1, "Cup", "home", money("2.00"))], orders, [(i, i, 1, 1, money("2.00")) for i in (1, 2, 3)])
    store = TableStore(spark, str(tmp_path))
    cleansing.cleanse_and_run(store, t, "test")
    before = store.read("order_totals").orderBy("order_id").collect()
    ids = customers.inactive_customers(t["customers"], t["order_headers"], accounts.INACTIVE_SINCE)
    counts, left = accounts.erase(store, ids)
    assert counts == [("customers", 2), ("quarantine", 1), ("reporting_orders", 2)] and left == []
    assert store.read("order_totals").orderBy("order_id").collect() == before
    everything = [spark.read.parquet(str(f)) for f in tmp_path.glob("*/v-*/*")]
    texts = {v for df in everything for row in df.collect() for v in row if isinstance(v, str)}
    assert "p3@x.org" in texts and not texts & {"Person 1", "Person 2", "p1@x.org", "p2@x.org", "p4@x.org"}
    emails = [r["email"] for r in store.read("cleansed", "customers").collect()]
    assert len(set(emails)) == 3
