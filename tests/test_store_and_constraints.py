"""Published tables, audited writes and the constraint queries."""

from __future__ import annotations

from threading import Barrier

import pytest
from order_rows import TEST_PRODUCT, frames, money, ts

from ordermill.operators import constraints
from ordermill.plans import upkeep
from ordermill.sources.store import TableStore
from ordermill.sources.tables import SchemaMismatch, conform_columns
from ordermill.sources.schemas import ORDER_ITEMS


def test_publish_replaces_whole_group(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    a = spark.createDataFrame([(1,), (2,)], "x bigint")
    store.publish("g", {"t1": a, "t2": a})
    store.publish("g", {"t1": a.limit(1), "t2": a.limit(1)})
    assert store.read("g", "t1").count() == 1 and store.read("g", "t2").count() == 1


def test_unpublished_version_is_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    a = spark.createDataFrame([(1,)], "x bigint")
    store.publish("g", {"g": a})
    store.write_version("g", {"g": a.union(a)})
    assert store.read("g").count() == 1


def test_tables_of_a_version_are_written_at_the_same_time(spark, tmp_path):
    both = Barrier(2, timeout=30)

    class Table:
        """Its write ends only once the other table is being written too."""

        write = property(lambda self: self)
        mode = lambda self, _: self
        parquet = lambda self, path, **_: both.wait()

    folders = TableStore(spark, str(tmp_path / "s")).write_version("g", {"a": Table(), "b": Table()}, "1")
    assert folders == {"a": ["v-1/a"], "b": ["v-1/b"]}


def test_violation_report_counts(spark):
    t = frames(spark,
               [(1, "A", "a@x", None), (2, None, "a@x", ts("2024-01-01 00:00:00")),
                (2, "B", "A@x", ts("2024-01-01 00:00:00"))],
               [TEST_PRODUCT],
               [(1, 1, "pending", None), (2, 5, None, None), (3, None, "x", None)],
               [(1, 9, 1, 1, money("1.00")), (2, None, 2, 1, money("1.00"))])
    rep = constraints.violation_report(
        t, required={"customers": ("name", "created_at")}, keys={"customers": "id"},
        unique={"customers": ("email",)}, references=constraints.INPUT_REFERENCES)
    got = sorted((r[0], r[1], r[2], r[3]) for r in rep.collect())
    assert got == [
        ("customers", "not_null", "created_at", 1), ("customers", "not_null", "name", 1),
        ("customers", "primary_key", "id", 1),
        # Emails compare exactly: 'A@x' is another value than 'a@x'.
        ("customers", "unique", "email", 1),
        ("order_headers", "foreign_key", "customer_id", 1),
        ("order_items", "foreign_key", "order_id", 1),
        ("order_items", "foreign_key", "product_id", 1),
    ]


def test_read_refuses_mistyped_column(spark):
    bad = spark.createDataFrame([(1, 1, 1, 1.5, 2.0)],
                                "id bigint, order_id bigint, product_id bigint, "
                                "quantity double, unit_price double")
    with pytest.raises(SchemaMismatch, match="quantity is double"):
        conform_columns(bad, ORDER_ITEMS)


def test_append_refuses_stored_and_repeated_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "u"))
    base = spark.createDataFrame([(1, 5), (2, 6)], "order_id bigint, v bigint")
    store.publish("t", {"t": base})
    assert upkeep.append_totals(store, "t", spark.createDataFrame([(3, 1)], base.schema)) == 3
    with pytest.raises(upkeep.KeyCollision) as err:
        upkeep.append_totals(store, "t", spark.createDataFrame([(3, 1), (4, 1), (4, 2)],
                                                               base.schema))
    listed = {(r["reason"], r["order_id"]) for r in spark.read.parquet(err.value.location).collect()}
    assert listed == {("stored", 3), ("repeated", 4)}
    assert (err.value.stored, err.value.repeated) == (1, 1)
    assert store.read("t").count() == 3
