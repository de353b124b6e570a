"""What happens when something goes wrong: stopped runs, refused writes, odd files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from order_rows import TEST_CUSTOMER, TEST_PRODUCT, frames, money, ts
from pyspark.sql import functions as F

from ordermill.operators import checks, totals
from ordermill.plans import batch, upkeep
from ordermill.sources.schemas import INPUT_TABLES
from ordermill.sources.store import TableStore
from ordermill.sources.tables import SchemaMismatch, read_table


def shop(spark, count, quantity=2):
    orders = [(i, 1, "pending", ts("2024-05-01 10:00:00") if i % 2 else ts("2024-05-02 10:00:00"))
              for i in range(1, count + 1)]
    items = [(i, i, 1, quantity, money("3.00")) for i in range(1, count + 1)]
    return frames(spark, [TEST_CUSTOMER], [TEST_PRODUCT], orders, items)


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("stop", ["daily_order_summary", "staging", "validation_report"])
def test_restart_equals_an_uninterrupted_run(spark, tmp_path, monkeypatch, stop):
    store, clean = (TableStore(spark, str(tmp_path / n)) for n in ("stopped", "clean"))
    batch.run_batch(spark, shop(spark, 2), store)  # an older complete run over other data
    publish, commit = store.publish, store.commit

    def failing(call):
        def inner(group, *args, **kwargs):
            if group == stop:
                raise OSError("stopped here")
            return call(group, *args, **kwargs)
        return inner

    monkeypatch.setattr(store, "publish", failing(publish))
    monkeypatch.setattr(store, "commit", failing(commit))
    with pytest.raises(OSError, match="stopped here"):
        batch.run_batch(spark, shop(spark, 5), store)
    monkeypatch.undo()
    resumed = batch.run_batch(spark, shop(spark, 5), store, resume=True)
    assert rows(resumed) == rows(batch.run_batch(spark, shop(spark, 5), clean))
    for group, table in [("order_totals", None), ("daily_order_summary", None), ("validation_report", None),
                         *[("staging", t) for t in batch.STAGE_TABLES]]:
        assert rows(store.read(group, table)) == rows(clean.read(group, table))


def test_refused_append_lists_every_colliding_key(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    t = shop(spark, 40)
    stored = totals.order_totals(t["order_headers"], t["order_items"])
    assert upkeep.append_totals(store, "order_totals", stored) == 40
    with pytest.raises(upkeep.KeyCollision) as error:
        upkeep.append_totals(store, "order_totals", stored.where("order_id > 5"))
    listed = spark.read.parquet(error.value.location)
    assert error.value.stored == 35 and listed.count() == 35 and store.read("order_totals").count() == 40


@pytest.mark.parametrize("others, stored", [("order_id <= 10", None), ("order_id > 10", 20)])
def test_keys_appended_meanwhile_are_refused(spark, tmp_path, others, stored):
    store = TableStore(spark, str(tmp_path))
    t = shop(spark, 20)
    both = totals.order_totals(t["order_headers"], t["order_items"])
    create, raced = store._create_text, []

    def late(path, text):
        if not raced:  # between the check of the keys and the commit
            raced.append(1)
            upkeep.append_totals(TableStore(spark, str(tmp_path)), "order_totals", both.where(others))
        return create(path, text)

    store._create_text = late
    if stored:
        assert upkeep.append_totals(store, "order_totals", both.where("order_id <= 10")) == stored
    else:
        with pytest.raises(upkeep.KeyCollision, match="10 keys already stored"):
            upkeep.append_totals(store, "order_totals", both.where("order_id <= 10"))
        assert store.read("order_totals").count() == 10


def test_a_commit_number_is_given_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda n: store._create_text(f"{tmp_path}/t/_commits/1.json", str(n)), range(40)))
    assert taken.count(True) == 1
    assert store._read_text(f"{tmp_path}/t/_commits/1.json") == str(taken.index(True))


def test_two_appends_at_once_both_stay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first, second = (store.write_version("t", {"t": spark.range(n)})["t"] for n in (3, 4))
    write, raced = store._create_text, []

    def late(path, text):
        if not raced:  # another writer takes the number first
            raced.append(1)
            TableStore(spark, str(tmp_path)).add_folders("t", "t", second)
        return write(path, text)

    store._create_text = late
    store.add_folders("t", "t", first)
    assert store.read("t").count() == 7


def test_file_that_lacks_a_column_is_refused(spark, tmp_path):
    items = shop(spark, 3)["order_items"]
    path = str(tmp_path / "order_items.parquet")
    items.write.parquet(path)
    assert read_table(spark, str(tmp_path), "order_items").count() == 3
    items.drop("quantity").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="quantity"):
        read_table(spark, str(tmp_path), "order_items", INPUT_TABLES["order_items"])


def test_one_missing_table_fails_only_its_check(spark, tmp_path):
    for name, df in shop(spark, 4).items():
        if name != "customers":
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
    report = batch.validation_report(spark, str(tmp_path), out_root=str(tmp_path / "out")).collect()
    assert {r["name"] for r in report if not r["passed"]} == {checks.CHECK_NAMES[5]}
    long = checks.validate(spark, [("x", lambda: (_ for _ in ()).throw(ValueError("e" * 5000)))]).first()
    assert long["message"] == "e" * 5000


def test_daily_refresh_of_changed_and_undated_orders(spark):
    t = shop(spark, 4)
    stored, items = t["order_headers"], t["order_items"]
    undated = stored.where("id = 4").withColumn("created_at", F.lit(None).cast("timestamp_ntz"))
    stored = stored.where("id < 4").unionByName(undated)
    changed = stored.where("id = 1").withColumn("status", F.lit("cancelled")).unionByName(undated)
    now = stored.where("id > 1").unionByName(changed.where("id = 1"))
    before, want = (totals.daily_summary(o, totals.order_totals(o, items)) for o in (stored, now))
    assert rows(upkeep.upsert_daily(before, stored, changed, items)) == rows(want)
