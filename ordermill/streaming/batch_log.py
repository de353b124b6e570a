"""Tables that a stream keeps up to date, stored as a log of its batches.

A micro-batch writes its rows into a folder named after the batch, in overwrite
mode, so a batch that is replayed after a failure replaces its own rows. Where a
table changes per key, the folder holds the changed rows, and the newest row of a
key counts. Every few batches the log is folded into one folder, so a reader
takes the newest fold and the few batches after it, however long the stream has
run. Folders that a fold replaces stay on disk until a retention policy removes
them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"
FOLD_EVERY = 16  # batches


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every completed batch folder under ``root`` as one table, without the batch column."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):  # nothing written yet
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(root)
    return df.select(*[f.name for f in schema.fields])


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches under ``root`` that were written to the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{BATCH_COL}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def read_log(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """The newest fold and the batches after it, with their numbers; ``upto`` a batch if given.

    A fold made at batch ``upto`` itself isn't used, since a replay makes it anew.
    """
    folds = [b for b in complete_batches(spark, f"{root}_folded") if upto is None or b < upto]
    since = folds[-1] if folds else -1
    batches = [b for b in complete_batches(spark, root) if b > since and (upto is None or b <= upto)]
    parts = [spark.read.option("basePath", folder).parquet(*[f"{folder}/{BATCH_COL}={b}" for b in numbers])
             for folder, numbers in ((f"{root}_folded", folds[-1:]), (root, batches)) if numbers]
    if not parts:
        raise FileNotFoundError(f"no batch was written under {root}")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def write_changes(df: DataFrame, root: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                  every: int = FOLD_EVERY) -> None:
    """Write a batch of the log, and after each ``every`` batches what ``fold`` makes of the log."""
    write_batch(df, root, batch_id)
    if (batch_id + 1) % every == 0:
        write_batch(fold(read_log(df.sparkSession, root, batch_id)), f"{root}_folded", batch_id)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for every key of a log of changed rows."""
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc()))
    return log.withColumn("_n", newest).where("_n = 1").drop("_n", BATCH_COL)
