"""Declared constraints of the order model, checked as queries.

Parquet enforces neither keys nor ``NOT NULL``, so every constraint is a
query returning its violations: null counts in required columns, key values
held by more than one row, repeated emails and references to missing parents.
Each is one aggregation per table; the report is small whatever the input
size (one row per table, column and constraint).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLS = ["table_name", "constraint", "column_name", "violations"]

# Declared references of the input tables: (child table, column, parent table, parent key).
INPUT_REFERENCES = (
    ("order_headers", "customer_id", "customers", "id"),
    ("order_items", "order_id", "order_headers", "id"),
    ("order_items", "product_id", "products", "id"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_counts(tables: dict[str, DataFrame], required: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per (table, required column) with its number of null rows, zeros included."""
    parts = []
    for name, cols in required.items():
        agg = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            agg.unpivot([], list(cols), "column_name", "null_count")
            .select(F.lit(name).alias("table_name"), "column_name",
                    F.col("null_count").cast("bigint").alias("null_count")))
    return _union(parts)


def duplicate_keys(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Key values held by more than one row, per table; null keys are left out."""
    parts = [
        df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "row_count")
        for name, df in tables.items()
    ]
    return _union(parts)


def duplicate_values(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Non-null values of ``column`` held by two or more rows, compared exactly."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))


def duplicate_emails(customers: DataFrame) -> DataFrame:
    return duplicate_values(customers, "email", "customer_count")


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, key: str = "id") -> DataFrame:
    """Child rows whose non-null ``column`` names no parent row.

    An anti join: a parent key stored twice still matches once, and a skewed
    child key is split across tasks by adaptive execution.
    """
    parents = parent.select(F.col(key).alias(column))
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def orphan_counts(tables: dict[str, DataFrame], references=INPUT_REFERENCES) -> DataFrame:
    """One row per reference with its number of orphan child rows, zeros included."""
    parts = [
        orphan_rows(tables[child], col, tables[parent], key)
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
        .select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"), "orphan_rows")
        for child, col, parent, key in references
    ]
    return _union(parts)


def violation_report(tables: dict[str, DataFrame], required: dict[str, tuple[str, ...]],
                     keys: dict[str, str], unique: dict[str, tuple[str, ...]] | None = None,
                     references=()) -> DataFrame:
    """Every violated constraint in one table, one row per (table, constraint, column).

    ``not_null`` and ``foreign_key`` count offending rows; ``primary_key`` and
    ``unique`` count distinct values held by more than one row.
    """
    parts = [
        null_counts(tables, required).select(
            "table_name", F.lit("not_null").alias("constraint"), "column_name",
            F.col("null_count").alias("violations"))
    ]
    for name, key in keys.items():
        parts.append(
            duplicate_keys({name: tables[name]}, key).groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("violations"))
            .select("table_name", F.lit("primary_key").alias("constraint"),
                    F.lit(key).alias("column_name"), "violations"))
    for name, cols in (unique or {}).items():
        for col in cols:
            parts.append(
                duplicate_values(tables[name], col, "_n")
                .agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit("unique").alias("constraint"),
                        F.lit(col).alias("column_name"), "violations"))
    if references:
        parts.append(
            orphan_counts(tables, references).select(
                F.col("child_table").alias("table_name"), F.lit("foreign_key").alias("constraint"),
                F.col("child_column").alias("column_name"),
                F.col("orphan_rows").alias("violations")))
    return _union(parts).where(F.col("violations") > 0).select(*REPORT_COLS)
