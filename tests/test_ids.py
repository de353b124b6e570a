"""Dense surrogate ids against a brute-force numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.functions import ids
from ordermill.functions.ids import with_dense_id


def test_dense_ids_match_sorted_order_on_any_partitioning(spark):
    rows = [(k % 37 if k % 11 else None, f"v{k % 5}") for k in range(500)]
    df = spark.createDataFrame(rows, "k bigint, v string")
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    for parts in (1, 7):
        got = with_dense_id(df.repartition(parts), ["k"], start=41, buckets=parts + 2)
        out = sorted((r["id"], r["k"], r["v"]) for r in got.collect())
        assert [i for i, _, _ in out] == list(range(42, 42 + len(rows)))
        assert [(k, v) for _, k, v in out] == want


def test_dense_ids_on_empty_input(spark):
    df = spark.createDataFrame([], "k bigint")
    assert with_dense_id(df, ["k"]).count() == 0


def test_rows_without_a_key_come_first_in_order_of_the_next_column(spark):
    rows = [(None if k < 600 else k, None if k % 50 == 0 else k * 7 % 1000) for k in range(1000)]
    want = sorted(rows, key=lambda r: tuple((v is not None, v or 0) for v in r))
    df = spark.createDataFrame(rows, "key bigint, line bigint")
    for parts in (1, 7):
        got = with_dense_id(df.repartition(parts), ["key"], buckets=8).orderBy("id").collect()
        assert [r["id"] for r in got] == list(range(1, 1001))
        assert [(r["key"], r["line"]) for r in got] == want


def test_closing_gaps_keeps_the_order(spark, monkeypatch):
    df = spark.range(1, 5001).select("id", (F.col("id") % 7 != 0).alias("kept"), F.col("id").alias("was"))
    want = [(n, i) for n, i in enumerate((i for i in range(1, 5001) if i % 7), start=1)]
    for most in (ids.MOST_GAPS, 10):
        monkeypatch.setattr(ids, "MOST_GAPS", most)
        assert sorted((r["id"], r["was"]) for r in ids.renumbered(df, F.col("kept")).collect()) == want


def test_closing_few_gaps_moves_no_row_to_another_task(spark):
    df = spark.range(1, 5001, numPartitions=3).select(
        "id", (F.col("id") != 40).alias("kept"), F.spark_partition_id().alias("was"))
    assert ids.renumbered(df, F.col("kept")).where(F.spark_partition_id() != F.col("was")).count() == 0
