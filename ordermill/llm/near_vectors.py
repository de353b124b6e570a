"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Every vector lives in the cell of its nearest centre and visits each other cell
whose centre is almost as near. A visitor is compared with the residents of the
cell, so each linked pair is counted once from either side. The centres are
fitted on a bounded sample; every vector is assigned and compared.

Cells only decide which vectors meet. Two vectors with cosine c to each other
see any centre under cosines that differ by at most sqrt(2 - 2c), and by far
less for most centres; ``slack`` is how much difference is covered. Tests
measure the share of links found against all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from ordermill.llm.links import components, spanning_links
from ordermill.sources.shared import saved

SAMPLE = 32_768    # vectors that the centres are fitted on
MAX_CELLS = 8_192  # bounds the centres that each task holds
BLOCK = 2_048      # residents or visitors compared at once
SLACK = 0.12


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow or underflow."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cell_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of spherical k-means, started from evenly spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([(vectors[at:at + BLOCK] @ centres.T).argmax(axis=1)
                                  for at in range(0, len(vectors), BLOCK)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def comparable(vectors: DataFrame, key: str, vector: str) -> tuple[DataFrame, DataFrame]:
    """The usable vectors as ``_key`` and ``vector``, all of one length, and the other keys.

    Shorter vectors are filled up with zeros to the longest length.
    """
    value = F.col(vector)
    fit = F.coalesce(F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
                     & F.exists(value, lambda x: x != 0), F.lit(False))
    usable = vectors.where(fit)
    longest = usable.agg(F.max(F.size(vector))).first()[0] or 0
    kind = vectors.schema[vector].dataType.elementType
    filled = F.concat(value, F.array_repeat(F.lit(0).cast(kind), F.lit(longest) - F.size(value)))
    return (usable.select(F.col(key).alias("_key"), filled.alias("vector")),
            vectors.where(~fit).select(F.col(key).alias("_key")))


def near_vector_groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                       cosine: float = 0.95, slack: float = SLACK) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors with at least this
    cosine), ``component_id`` (smallest key reachable over links) and ``kept``.

    Vectors that are null, empty, all zero, or hold a null, NaN or infinite
    component link with nothing and are kept. Equal vectors are compared as one
    and counted as many. Large cells are compared in blocks, each by its own
    task. Rows with a null key are left out.
    """
    rows, others = comparable(vectors.where(F.col(key).isNotNull()), key, vector)
    nodes = saved(rows.groupBy("vector").agg(F.min("_key").alias("node"), F.count("*").alias("copies")))
    total = nodes.count()
    alone = others.select(F.col("_key").alias(key), F.lit(0).cast("long").alias("n_links"),
                          F.col("_key").alias("component_id"), F.lit(True).alias("kept"))
    if total == 0:
        return alone
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("vector").toPandas()
    # Four times the root of the rows: more cells compare fewer pairs, but every vector meets every centre.
    cells = max(1, min(MAX_CELLS, 4 * math.isqrt(total), len(sample) // 4))
    centres = cell_centres(unit(np.stack(sample["vector"])), cells)

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                stacked = np.stack(part["vector"]).astype(number)
                near = unit(stacked) @ centres.T
                home = near.argmax(axis=1)
                row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - slack)
                packed = part.assign(vector=[v.tobytes() for v in stacked])
                yield packed.iloc[row].assign(cell=cell, resident=home[row] == cell)

    number = np.float32 if isinstance(nodes.schema["vector"].dataType.elementType, FloatType) else np.float64
    schema = "vector binary, node long, copies long, cell long, resident boolean"
    placed = saved(nodes.mapInPandas(assigned, schema))
    # One row per cell, so at most MAX_CELLS rows.
    sizes = placed.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK).alias("visiting"),
        F.ceil(F.greatest(F.sum(F.col("resident").cast("long")), F.lit(1)) / BLOCK).alias("living"))
    dealt = placed.join(F.broadcast(sizes), "cell")
    slot = lambda parts: F.pmod(F.xxhash64("node"), F.col(parts))
    visitors = dealt.select("*", slot("visiting").alias("guests"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("living") - 1)).alias("hosts"), F.lit(False).alias("host"))
    residents = dealt.where("resident").select("*", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("visiting") - 1)).alias("guests"),
        slot("living").alias("hosts"), F.lit(True).alias("host"))
    columns = ["cell", "guests", "hosts", "host", "node", "copies", "vector"]

    def unpacked(packed: pd.Series) -> np.ndarray:
        return unit(np.frombuffer(b"".join(packed), number).reshape(len(packed), -1))

    def compared(block: pd.DataFrame) -> pd.DataFrame:
        hosts, guests = block[block["host"]], block[~block["host"]]
        if not len(hosts) or not len(guests):
            return pd.DataFrame({"node": [], "other": [], "links": []}, dtype="int64")
        close = unpacked(guests["vector"]) @ unpacked(hosts["vector"]).T >= cosine
        guest, host = guests["node"].to_numpy(), hosts["node"].to_numpy()
        close &= guest[:, None] != host[None, :]
        links = close @ hosts["copies"].to_numpy()
        g, h = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        few = close[np.ix_(g, h)]

        def near(item, others):  # guests first, then hosts
            hit = np.zeros(len(others), bool)
            if item < len(g):
                right = others >= len(g)
                hit[right] = few[item, others[right] - len(g)]
            else:
                left = others < len(g)
                hit[left] = few[others[left], item - len(g)]
            return hit

        names = np.concatenate([guest[g], host[h]])
        pairs = np.array(spanning_links(len(names), near), dtype=int).reshape(-1, 2)
        return pd.DataFrame({
            "node": np.concatenate([guest[g], names[pairs[:, 0]]]),
            "other": np.concatenate([guest[g], names[pairs[:, 1]]]),
            "links": np.concatenate([links[g], np.zeros(len(pairs), int)])})

    found = saved(visitors.select(columns).union(residents.select(columns))
                  .groupBy("cell", "guests", "hosts")
                  .applyInPandas(compared, "node long, other long, links long"))
    groups = components(found, "node", "other")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    per_node = (nodes.join(counts, "node", "left").join(groups, "node", "left")
                .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    return rows.join(per_node, "vector").select(
        F.col("_key").alias(key), "n_links", "component_id",
        (F.col("_key") == F.col("component_id")).alias("kept")).union(alone)


def near_vector_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all ``embeddings`` linked by a cosine of 0.95 or more."""
    return near_vector_groups(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
