"""Quality filter by importance resampling.

Two generative models of hashed n-grams are counted: one over labelled good
texts, the target, and one over all texts. The log ratio of the two is a
document's importance weight, taken at one length for all texts, so that small
differences between the models don't add up in long ones. Gumbel noise is added to the weights and the k
largest are taken, which draws k documents without replacement in proportion to
their weights. k is the number of documents whose weight is on the good side of
the value that best separates the labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spread import running_totals
from ordermill.sources.shared import saved

BUCKETS = 1 << 15
LABELLED = 20_000  # labelled rows that the target model and the cut are fitted on
GRAM = 3
LENGTH = 256       # n-grams that weights refer to
SHORT = 64         # n-grams of weight 0 added to each text, against chance in short ones


def grams(text: str | None) -> np.ndarray:
    """Buckets of the text's n-grams: byte trigrams with white space folded, and
    for each pair of neighbouring words whether they are the same word twice."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    data = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint32)
    count = max(0, len(data) - GRAM + 1)
    code = np.zeros(count, np.uint32)
    for i in range(GRAM):
        code = code * np.uint32(257) + data[i:count + i]
    hashed = (code * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(BUCKETS - 2)
    again = sum(map(bytes.__eq__, words, words[1:]))
    pairs = np.repeat([BUCKETS - 1, BUCKETS - 2], [again, max(0, len(words) - 1 - again)])
    return np.concatenate([hashed, pairs.astype(np.uint32)])


def cut_between(weights: np.ndarray, good: np.ndarray) -> float:
    """The value that splits good from bad rows with the least balanced error."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    lost = np.concatenate([[0], np.cumsum(good)]) / good.sum()
    let_in = 1 - np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
    edges = np.concatenate([[weights[0] - 1], (weights[:-1] + weights[1:]) / 2, [weights[-1] + 1]])
    return float(edges[np.argmin(lost + let_in)])


def resampled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
              good: str = "quality", labelled: int = LABELLED, seed: int = 29) -> DataFrame:
    """One row per document: ``key``, ``weight`` (log importance) and ``kept``.

    ``labels`` holds ``key`` and ``good`` (1 or 0) for some documents; at most
    ``labelled`` of them are used, chosen by hash. Everything else is counted
    over all documents. A null or empty text has weight 0. Without labels of
    both kinds every document is kept. Rows with a null key are left out.
    """
    known = (labels.select(F.col(key).alias("_key"), F.col(good).alias("good"))
             .where("_key is not null and good in (0, 1)").dropDuplicates(["_key"])
             .orderBy(F.xxhash64("_key"), "_key").limit(labelled))
    body = (docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(text).alias("text"))
            .join(F.broadcast(known), "_key", "left"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, label in zip(batch["text"], batch["good"], strict=True):
                seen = np.bincount(grams(text), minlength=BUCKETS)
                counts[0] += seen
                if label == 1:
                    counts[1] += seen
        used = np.flatnonzero(counts[0])
        yield pd.DataFrame({"bucket": used, "raw": counts[0, used], "target": counts[1, used]})

    # At most BUCKETS rows.
    sums = (body.mapInPandas(counted, "bucket long, raw long, target long")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    model = np.full((2, BUCKETS), 0.5)
    model[0, sums["bucket"]] += sums["raw"]
    model[1, sums["bucket"]] += sums["target"]
    raw, target = np.log(model / model.sum(axis=1, keepdims=True))
    ratio = target - raw

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        found = map(grams, texts)
        return pd.Series([ratio[g].sum() * LENGTH / (len(g) + SHORT) for g in found], dtype="float64")

    weighed = saved(body.select("_key", "good", weight("text").alias("weight")))
    fitted = weighed.where("good is not null").select("weight", "good").toPandas()  # at most `labelled` rows
    cut = cut_between(fitted["weight"].to_numpy(), fitted["good"].to_numpy() == 1)
    keep = weighed.where(F.col("weight") >= cut).count()
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_key"), 11) + 0.5) / float(1 << 53)
    drawn = weighed.withColumn("one", F.lit(1)).withColumn("drawn", F.log(-F.log(chance)) - F.col("weight"))
    return running_totals(drawn, "one", ["drawn", "_key"], [], "rank").select(
        F.col("_key").alias(key), "weight", (F.col("rank") < keep).alias("kept"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh all ``documents`` against those that ``labels`` calls good."""
    return resampled(spark.read.parquet(f"{source_dir}/documents.parquet"),
                     spark.read.parquet(f"{source_dir}/labels.parquet"))
