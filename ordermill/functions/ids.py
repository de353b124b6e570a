"""Dense surrogate ids that do not depend on partitioning.

A global ``row_number()`` runs in a single task and ``monotonically_increasing_id``
leaves gaps. Instead the rows are cut into buckets at approximate quantiles of
the ordering key, each bucket is numbered on its own in parallel, and each
bucket's numbers are shifted by the number of rows in the buckets before it.
A row's bucket depends on its values alone, so a lost task recomputes the same
ids, and the per-bucket offsets are a table of at most 2 * ``buckets`` + 1 rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ordermill.sources.shared import saved

_BUCKET = "_id_bucket"
#: Dropped ids that are sent to every task, at two bytes each.
MOST_GAPS = 1 << 22


def _bucket_of(key: Column, bounds: list, null_bucket: Column) -> Column:
    """Index of the first boundary >= key, as a balanced tree of comparisons."""

    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key <= F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(key.isNull(), null_bucket).otherwise(tree(0, len(bounds)))


def _bounds(df: DataFrame, column: str, n: int) -> list:
    """Values that cut the non-null rows into about ``n`` equal parts."""
    probs = [i / n for i in range(1, n)]
    return sorted(set(df.approxQuantile(column, probs, 0.001))) if probs else []


def with_dense_id(df: DataFrame, order_cols: list[str], *, start: int = 0,
                  id_col: str = "id", buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + n in ascending ``order_cols``.

    The first ordering column must be numeric; nulls sort first. Rows equal in
    every ordering column get adjacent ids in some order. The remaining
    columns of ``df`` break ties, so the result is repeatable.

    ``df`` is saved first, because its rows are read three times: for the
    boundaries, for the sizes of the buckets and for the numbering.
    """
    df = saved(df)
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = order_cols[0]
    bounds = _bounds(df, key, n)
    ties = [c for c in df.columns if c not in order_cols and c != id_col]
    # Rows without a key come first. They are cut into ranges of the next column, if it is
    # numeric, so that one task need not number all of them.
    null_bucket = F.lit(-1)
    following = (order_cols + ties)[1:2]
    if following and isinstance(df.schema[following[0]].dataType, NumericType):
        cuts = _bounds(df.where(F.col(key).isNull()), following[0], n)
        null_bucket = _bucket_of(F.col(following[0]), cuts, F.lit(-1)) - F.lit(len(cuts) + 2)
    staged = df.withColumn(_BUCKET, _bucket_of(F.col(key), bounds, null_bucket))
    sizes = staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # At most 2 * n + 1 rows, so a single-task running sum is cheap.
    offsets = sizes.select(
        _BUCKET,
        (F.sum("_n").over(Window.orderBy(_BUCKET)) - F.col("_n")).alias("_offset"),
    )
    w = Window.partitionBy(_BUCKET).orderBy(
        *[F.col(c).asc_nulls_first() for c in order_cols + ties])
    numbered = (
        staged.join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, F.lit(start) + F.col("_offset") + F.row_number().over(w))
    )
    cols = [id_col] + [c for c in df.columns if c != id_col]
    return numbered.select(*cols)


def renumbered(df: DataFrame, kept: Column, id_col: str = "id", block: int = 1 << 11) -> DataFrame:
    """The ``kept`` rows of ``df``, whose dense ids start at 1, with the gaps between their ids closed.

    An id goes down by the number of smaller ids that are dropped: those of the blocks before it
    and those of its own block. The blocks are counted from the ids alone and are few beside the
    rows, so the rows themselves are neither shuffled nor sorted while the dropped ids are few.
    """
    at, place = F.floor(F.col(id_col) / block).alias(_BUCKET), F.pmod(id_col, F.lit(block)).cast("smallint")
    dropped = df.where(~F.coalesce(kept, F.lit(False)))
    if dropped.count() > MOST_GAPS:
        return _renumbered_in_order(df.where(kept), id_col)
    gaps = dropped.groupBy(at).agg(F.collect_list(place).alias("_gaps"))
    before = F.coalesce(F.sum(F.size("_gaps")).over(
        Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = (df.select(at).distinct().join(gaps, _BUCKET, "left")
              .withColumn("_gaps", F.coalesce("_gaps", F.array().cast("array<smallint>")))
              .withColumn("_before", before))
    smaller = F.size(F.filter("_gaps", lambda gap: gap < place))
    return (df.where(kept).withColumn(_BUCKET, at).join(F.broadcast(blocks), _BUCKET)
            .withColumn(id_col, F.col(id_col) - F.col("_before") - smaller).select(*df.columns))


def _renumbered_in_order(df: DataFrame, id_col: str, bucket: int = 1 << 20) -> DataFrame:
    """Number the rows afresh in the order of their ids, which cut them into nearly equal buckets."""
    staged = df.withColumn(_BUCKET, F.floor(F.col(id_col) / bucket))
    sizes = staged.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    # One row for every 2 ** 20 rows, so a single-task running sum is cheap.
    offsets = sizes.select(_BUCKET, (F.sum("_n").over(Window.orderBy(_BUCKET)) - F.col("_n")).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(id_col))
    return (staged.withColumn(id_col, place).join(F.broadcast(offsets), _BUCKET)
            .withColumn(id_col, F.col("_offset") + F.col(id_col)).select(*df.columns))
