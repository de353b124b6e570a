"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, again from the start when
the queue runs out and the source may repeat. A document's virtual finish time
is the number of words its source has served by then, divided by the source's
target, so a source with twice the target moves twice as fast. Long documents are
served in packets, each with a finish time of its own, so that they don't hold up other
sources. All packets are sorted by finish time and served until the budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spread import running_totals
from ordermill.sources.shared import saved

PACKET = 256  # words served at once
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """One row per source: ``source``, ``rank``, ``source_size`` and ``target``.

    Weights repeat over the sources in order of their names, null last. A target
    stops at ``repeats`` times the source's size; what that leaves over goes to
    the other sources by weight, until none is above its limit.
    """
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("unnamed", F.col("source").isNull()).withColumn("one", F.lit(1)))
    ranked = saved(running_totals(sources, "one", ["unnamed", "source"], [], "rank").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))))
    limit, level = F.col("source_size") * repeats, 0.0
    while True:  # the level at which every source below its limit gets level * weight
        full = limit <= level * F.col("weight")
        budget, held, open_weight = ranked.agg(
            F.sum("source_size") * share, F.sum(F.when(full, limit).otherwise(0)),
            F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not open_weight or (budget - held) / open_weight <= level:
            break
        level = (budget - held) / open_weight
    return ranked.select("source", "rank", "source_size",
                         F.least(limit.cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
          weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
          seed: int = 17) -> DataFrame:
    """One row per document: ``key``, ``size`` in words, ``source_size``, ``target``
    (both of its source) and ``taken``, the words that the mix takes from it.

    The mix holds ``share`` times the words of all documents, and each source's part is
    within a packet or so of its target. ``taken`` is more than ``size`` if the document is
    repeated, and no whole multiple of it if the budget ends inside. A null text has no words;
    documents without a source form a source of their own. The same documents and seed always
    give the same mix. Documents without a key take part like any others. Rows that are equal
    in key, text and source are served as one document, as large as all of them.
    """
    return _mixed(docs, key, text, source, weights, share, repeats, seed).drop("_text")


def _mixed(docs: DataFrame, key: str, text: str, source: str = "source", weights: tuple[int, ...] = (3, 1, 2),
           share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The same with ``_text``, a hash that tells documents with an equal key apart."""
    sizes = saved(docs.select(
        F.col(key).alias("_key"), F.xxhash64(text, source).alias("_text"), F.col(source).alias("source"),
        word_count(F.col(text)).alias("size")).groupBy("_key", "_text", "source").agg(F.sum("size").alias("size")))
    targets = source_targets(sizes, weights, share, repeats)
    queued = sizes.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    queues = running_totals(queued.withColumn("turn", F.xxhash64(F.lit(seed), "_key", "_text")),
                            "size", ["turn", "_key", "_text"], ["rank"], "before")
    budget = targets.agg(F.sum(F.round("target"))).first()[0] or 0
    packets = queues.select("*", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("copy")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(PACKET).cast("long")))
        .alias("start")).withColumn("words", F.least(F.lit(PACKET), F.col("size") - F.col("start")))
    served = F.col("copy") * F.col("source_size") + F.col("before") + F.col("start") + F.col("words")
    line = running_totals(packets.withColumn("finish", served / F.greatest("target", F.lit(1e-9))), "words",
                          ["finish", "turn", "_key", "_text", "copy", "start"], [], "position")
    words = F.greatest(F.lit(0), F.least("words", F.lit(int(budget)) - F.col("position")))
    return line.groupBy("_key", "_text", "size", "source_size", "target").agg(F.sum(words).alias("taken")).select(
        F.col("_key").alias(key), "size", "source_size", "target", "taken", "_text")


def mixture(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents of the mix with all their columns, repeated ones as further rows.

    Texts stay whole: a document that is partly served when the budget ends is kept if that
    is at least half of it, or if the source has no other in the mix. So a source misses its
    target by little more than half a document, unless a single one is longer than that target.
    """
    only = (F.col("taken") < F.col("size")) & (F.col("taken") >= F.col("target") - PACKET)
    copies = F.when(only, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    taken = _mixed(docs, key, text, **options).where("taken > 0").select(
        F.col(key).alias("_key"), "_text", F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy"))
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), F.xxhash64(text, options.get("source", "source")).alias("_hash"))
    return whole.join(taken, F.col("_doc")[key].eqNullSafe(F.col("_key")) & (F.col("_hash") == F.col("_text"))).select("_doc.*")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources of all ``documents`` at weights 3, 1 and 2 into one and a half times their words."""
    return mixed(spark.read.parquet(f"{source_dir}/documents.parquet"))
