"""Groups of linked items: spanning links within a block, components across all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.sources.shared import saved

EDGES = 1 << 20  # edges that one task solves by itself


def spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """At most ``count`` - 1 pairs that connect items 0..count-1 as ``near`` does.

    ``near(i, others)`` says which of ``others`` link with item ``i``. Each item
    is compared once with those not reached yet, so dense groups cost little
    and are never spelled out as pairs.
    """
    pairs: list[tuple[int, int]] = []
    rest = np.arange(count)
    while len(rest):
        queue, rest = [int(rest[0])], rest[1:]
        while queue and len(rest):
            item = queue.pop()
            hit = near(item, rest)
            found = rest[hit].tolist()
            rest = rest[~hit]
            pairs += [(item, other) for other in found]
            queue += found
    return pairs


def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edges of one task with each component turned into a star around its smallest item."""
    root: dict[int, int] = {}

    def top(item: int) -> int:
        while root.setdefault(item, item) != item:
            root[item] = item = root[root[item]]
        return item

    for batch in batches:
        for high, low in zip(batch["high"].tolist(), batch["low"].tolist(), strict=True):
            a, b = top(high), top(low)
            root[max(a, b)] = min(a, b)
    pairs = [(item, top(item)) for item in list(root)]
    yield pd.DataFrame([p for p in pairs if p[0] != p[1]], columns=["high", "low"], dtype="int64")


def components(links: DataFrame, left: str, right: str, share: int = EDGES) -> DataFrame:
    """One row per linked item: ``node`` and ``component``, the smallest item reachable.

    In each round every task first solves its ``share`` of the edges by itself. If
    that is not all of them, a step of star contraction joins the results: every
    item hands its larger neighbours, then its smaller ones, to the smallest item
    it knows. Rounds grow with the logarithm of a component's size, and no item's
    neighbours are ever gathered. Links with a null end or between an item and
    itself are ignored.
    """
    edges = saved(links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
                  .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low"))))
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, tasks = now, -(-now[0] // share)
        edges = saved(edges.repartition(max(1, tasks)).mapInPandas(stars, "high long, low long"))
        if tasks <= 1:
            break
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        smallest = both.groupBy("node").agg(F.min("other").alias("hub"))
        smallest = smallest.select("node", F.least("node", "hub").alias("hub"))
        outward = (both.where("other > node").join(smallest, "node")
                   .select(F.col("other").alias("high"), F.col("hub").alias("low")).distinct())
        hubs = outward.groupBy("high").agg(F.min("low").alias("hub"))
        inward = outward.join(hubs, "high")
        edges = saved(inward.where("low > hub").select(F.col("low").alias("high"), F.col("hub").alias("low"))
                      .union(hubs.select("high", "hub")).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
