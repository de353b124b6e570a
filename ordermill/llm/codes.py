"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Every part position has a codebook of its own, refined by rounds of k-means over all
vectors. The parts of each block of vectors are put into metric trees once; in each round
they tell how much of the block every entry owns, whole balls at a time, and only these
sums are brought together. All arithmetic on parts is in whole numbers, so results don't
depend on how the rows are divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.ball_trees import Forest
from ordermill.llm.spread import broadcast_if_small
from ordermill.llm.vectors import finite_vectors, scaled
from ordermill.sources.shared import saved

SCALE = 256        # whole steps per unit of a vector's component
LARGEST = 1 << 26  # whole steps at most, so that squared distances fit in 64 bits
PARTS = 16
ENTRIES = 64       # two hexadecimal digits name an entry, so 256 at most
ROUNDS = 2
BLOCK = 4096       # vectors that share their trees


def refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts it owns; unused ones stay."""
    def owned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = 0, 0
        for batch in batches:
            for trees in batch["trees"]:
                more = Forest.from_bytes(trees).shares(codebooks)
                sums, counts = sums + more[0], counts + more[1]
        if isinstance(counts, np.ndarray):
            part, entry = np.nonzero(counts)
            yield pd.DataFrame({"part": part, "entry": entry, "count": counts[part, entry],
                                "sums": list(sums[part, entry])})

    size = codebooks.shape[2]
    totals = (blocks.select("trees").mapInPandas(owned, "part int, entry int, count long, sums array<long>")
              .groupBy("part", "entry").agg(F.sum("count"), *[F.sum(F.get("sums", F.lit(i))) for i in range(size)]))
    better = codebooks.copy()
    for part, entry, count, *sums in totals.collect():  # one row for each entry at most
        better[part, entry] = [total // count for total in sums]
    return better


def coded(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
          parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """One row per usable vector, and the codebooks by (part, entry, component).

    Rows hold ``key``, ``code`` (two hexadecimal digits for each part), ``error`` (squared
    distance to what the code stands for) and ``label_error`` (errors summed over the rows
    with an equal ``label``; rows without one count together).

    Unusable are null and empty vectors and those with a null, NaN or infinite component; they
    and rows with a null key are left out. Repeated rows count each time. A codebook starts as
    the parts of the vectors with the smallest keys, so with fewer vectors it has fewer entries.
    """
    rows = finite_vectors(vectors, key, vector, F.col(label).cast("string").alias("label"), multiple=parts)
    first = rows.orderBy("_key", "vector").limit(entries).select("vector").toPandas()["vector"]
    kind = rows.schema["_key"].dataType.simpleString()

    def cut(column: pd.Series) -> np.ndarray:
        whole = scaled(column, SCALE, LARGEST)
        return whole.reshape(len(whole), parts, -1)

    def planted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                some = batch.iloc[at:at + BLOCK]
                yield pd.DataFrame({"keys": [some["_key"].to_list()], "labels": [some["label"].to_list()],
                                    "trees": [Forest.grown(cut(some["vector"])).to_bytes()]})

    blocks = saved(rows.mapInPandas(planted, f"keys array<{kind}>, labels array<string>, trees binary"))
    codebooks = cut(first).transpose(1, 0, 2) if len(first) else np.zeros((parts, 0, 0), np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = refined(blocks, codebooks)

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, labels, trees in batch.itertuples(index=False):
                chosen, squared = Forest.from_bytes(trees).nearest(codebooks)
                yield pd.DataFrame({"_key": keys, "label": labels, "error": squared.sum(axis=1),
                                    "code": [bytes(row).hex() for row in chosen.astype(np.uint8)]})

    codes = saved(blocks.mapInPandas(named, f"_key {kind}, label string, error long, code string"))
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    by_label = broadcast_if_small(by_label, "coalesce(length(_label), 0) + 8")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("_key").alias(key), "code", "error", "label_error"), codebooks


def coded_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compress all ``embeddings`` to 16 bytes each, with a digest of the codebooks."""
    codes, codebooks = coded(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
