"""Profiles of tables: nulls, distinct values, skew, and references found from the values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, column and value: table_name, column_name, value (as text), number and rows.

    ``number`` is the value of a BIGINT column. Counting before anything else makes the
    most frequent values as cheap as any.
    """
    parts, places = [], []
    for name, df in tables.items():
        columns = []
        for f in df.schema.fields:
            places.append((name, f.name))
            whole = isinstance(f.dataType, T.LongType)
            columns.append(F.struct(
                F.lit(len(places)).alias("place"),
                (F.lit(None) if whole else F.col(f.name)).cast("string").alias("value"),
                (F.col(f.name) if whole else F.lit(None)).cast("bigint").alias("number")))
        parts.append(df.select(F.inline(F.array(*columns))))
    # Rows travel with the place of their column in this list, and numbers without their text.
    table, column = (F.element_at(F.array(*map(F.lit, names)), F.col("place")) for names in zip(*places, strict=True))
    return (reduce(DataFrame.unionByName, parts).groupBy("place", "value", "number").agg(F.count(F.lit(1)).alias("rows"))
            .select(table.alias("table_name"), column.alias("column_name"),
                    F.coalesce("value", F.col("number").cast("string")).alias("value"), "number", "rows"))


def found_references(counts: DataFrame, key: str = "id", share: float = 0.95) -> DataFrame:
    """For each number column, the other table whose ``key`` holds most of its rows, if at least ``share``.

    Gives table_name, column_name, refers_to and orphan_count, the rows that the key lacks. Tables
    that hold equally many rows are taken in alphabetical order.
    """
    numbers = counts.where(F.col("number").isNotNull())
    keys = numbers.where(F.col("column_name") == key).groupBy("number").agg(
        F.collect_set("table_name").alias("parents"))  # at most one entry per table
    totals = numbers.groupBy("table_name", "column_name").agg(F.sum("rows").alias("all_rows"))
    held = (numbers.join(keys, "number").select("table_name", "column_name", "rows", F.explode("parents").alias("refers_to"))
            .where("table_name <> refers_to").groupBy("table_name", "column_name", "refers_to").agg(F.sum("rows").alias("held")))
    best = Window.partitionBy("table_name", "column_name").orderBy(F.desc("held"), "refers_to")
    return (held.join(totals, ["table_name", "column_name"]).where(F.col("held") >= F.col("all_rows") * F.lit(share).cast("decimal(3,2)"))
            .withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
            .select("table_name", "column_name", "refers_to", (F.col("all_rows") - F.col("held")).alias("orphan_count")))


def column_profiles(tables: dict[str, DataFrame], counts: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, distinct values, rows of the most frequent one, and its reference.

    Columns of empty tables have a row too.
    """
    columns = counts.sparkSession.createDataFrame(
        [(name, column) for name, df in tables.items() for column in df.columns], "table_name string, column_name string")
    present = F.when(F.col("value").isNotNull(), F.col("rows"))
    figures = counts.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.max(present).alias("top_count"))
    on = ["table_name", "column_name"]
    numbers = ["row_count", "null_count", "distinct_count", "top_count"]
    return (columns.join(figures, on, "left").join(found_references(counts), on, "left")
            .select(*on, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers], "refers_to", "orphan_count"))
