"""Finding the rows that keep an order table from satisfying its constraints.

Tables are tested parents first, because a row that names a quarantined parent
is quarantined too. No value is ever altered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.schemas import TableSpec

VERDICT_COLS = ("constraint", "column_name")


def _mark(rows: DataFrame, meeting: DataFrame, on: str, constraint: str, column: str) -> DataFrame:
    """Name ``constraint`` on rows not yet marked whose ``on`` value is not in ``meeting``."""
    joined = rows.join(meeting.select(on).distinct().withColumn("_met", F.lit(True)), on, "left")
    broken = F.col("constraint").isNull() & F.col("_met").isNull()
    return joined.withColumns({
        "constraint": F.when(broken, F.lit(constraint)).otherwise(F.col("constraint")),
        "column_name": F.when(broken, F.lit(column)).otherwise(F.col("column_name")),
    }).drop("_met")


def tested_rows(spec: TableSpec, rows: DataFrame, kept: dict[str, DataFrame],
                together: str | None = None) -> DataFrame:
    """Distinct ``rows`` with the first constraint each one breaks, null for rows to keep.

    Nulls are tested first, in column order; then unique columns, where the row with
    the smallest id stays; then references to the ``kept`` rows of parent tables.

    ``together`` names a reference that few rows share. Rows are then dealt out by it once,
    both to find copies and to meet their parents.
    """
    null_column = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.columns])
    marked = rows.select(*spec.columns).withColumns({
        "constraint": F.when(null_column.isNotNull(), F.lit("not_null")),
        "column_name": null_column,
    })
    incomplete = marked.where(F.col("constraint").isNotNull()).distinct()
    found = marked.where(F.col("constraint").isNull())
    if together:
        found = found.repartition(together)
    found = found.distinct()
    for column in spec.unique:
        # One id per value, matched on the id: a value shared by very many rows is no hot key.
        first = found.where(F.col("constraint").isNull()).groupBy(column).agg(F.min("id").alias("id"))
        found = _mark(found, first, "id", "unique", column)
    for column, parent, key in spec.references:
        found = _mark(found, kept[parent].select(F.col(key).alias(column)), column, "foreign_key", column)
    return found.select(*spec.columns, *VERDICT_COLS).unionByName(incomplete)


def kept_rows(tested: DataFrame) -> DataFrame:
    return tested.where(F.col("constraint").isNull()).drop(*VERDICT_COLS)


def quarantined_rows(tested: DataFrame) -> DataFrame:
    return tested.where(F.col("constraint").isNotNull())
