"""Reading input tables with their declared schema, and the output location.

Values are never cast on read: a file whose column is missing or stored with
another type is refused, so a price can never be silently rounded or a
quantity truncated on the way in.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.schemas import INPUT_TABLES, TableSpec
from ordermill.sources.shared import shared_folder

FEW_FILES = 16  # opened one by one, which is faster than a job
OUTPUT_DIR_CONF = "spark.ordermill.output.dir"


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def conform_columns(df: DataFrame, spec: TableSpec, source: str = "") -> DataFrame:
    """Select the declared columns in order, refusing missing or mistyped ones.

    Columns not declared are dropped; nullability is not compared because
    Parquet files mark every column nullable.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in spec.schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        where = f" in {source}" if source else ""
        raise SchemaMismatch(f"{spec.name}{where}: " + "; ".join(problems))
    return df.select(*[F.col(c) for c in spec.columns])


def read_table(spark: SparkSession, base_dir: str, name: str,
               spec: TableSpec | None = None) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` and check it against its declared schema.

    Spark takes a table's schema from one of its files and fills columns that
    another file lacks with nulls, so every file's own schema is checked.
    """
    spec = spec or INPUT_TABLES[name]
    path = table_path(base_dir, name)
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda f: conform_columns(spark.read.parquet(f), spec, f),
                          one_of_each_schema(spark, files)))
    return conform_columns(table, spec, path)


def one_of_each_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """One of the Parquet ``files`` for each schema that occurs among them.

    With more than a few files, the executors read the schemas from the files' footers in
    one job. A file that they can reach only through Spark stands for itself.
    """
    if len(files) <= FEW_FILES:
        return files

    # Both functions stand in here so that executors run them without this library.
    def stated(file: str) -> str:
        try:
            system, path = FileSystem.from_uri(file)
            return parquet.read_schema(path, filesystem=system).to_string(show_schema_metadata=False,
                                                                          show_field_metadata=False)
        except (OSError, pa.ArrowException):
            return file

    def schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(schema=[stated(file) for file in batch["file"]])

    tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame(pd.DataFrame({"file": files})).repartition(tasks)
    return [row["file"] for row in listed.mapInPandas(schemas, "file string, schema string")
            .groupBy("schema").agg(F.min("file").alias("file")).collect()]


def read_inputs(spark: SparkSession, base_dir: str,
                names: tuple[str, ...] = tuple(INPUT_TABLES)) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def output_root(spark: SparkSession, *parts: str) -> str:
    """Where jobs write their tables.

    ``spark.ordermill.output.dir`` when set, else a folder under the
    session's checkpoint folder, which all executors share.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = os.path.join(shared_folder(spark), "ordermill")
    return os.path.join(base, *parts)
