"""Exact duplicate texts through an extendible-hash index.

A text's key is a 64-bit hash of its normalised form. Texts whose key no other has
are alone; only the others are brought together. The leading bits of the
key select a slot of the directory. The directory starts with one bucket and
doubles wherever a bucket holds more rows than it should, so crowded key ranges
get more buckets; a bucket whose rows share all directory bits, such as many
copies of one text, gets overflow pages instead. Each page is a task's work: it
chains the texts of a key and compares their bytes, and entries of pages that
belong to one bucket are then compared with each other in the same way. The
index entries lie in the shared checkpoint folder; the directory is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spread import broadcast_if_small
from ordermill.sources.shared import saved

PAGES_PER_TASK = 4  # buckets and pages aimed at for each shuffle partition


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")),
                            r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def directory(counts: dict[int, int], depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """(slot, bucket, pages) of each used slot, from the number of rows in each.

    A bucket covers the slots that agree in its first bits. It splits in two
    while it is overfull and has bits left; buckets are named by their first slot.
    """
    slots, todo = [], [(0, depth, sorted(counts))]
    while todo:
        first, free_bits, held = todo.pop()
        rows = sum(counts[s] for s in held)
        if rows <= capacity or free_bits == 0:
            slots += [(slot, first, -(-rows // capacity)) for slot in held]
            continue
        middle = first + (1 << free_bits - 1)
        todo += [(start, free_bits - 1, part) for start, part in (
            (first, [s for s in held if s < middle]), (middle, [s for s in held if s >= middle])) if part]
    return slots


def exact_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      hash_bits: int = 64) -> DataFrame:
    """One row per document: ``key``, ``keep_id`` (smallest key with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are equal when their normalised forms are identical byte for byte;
    null equals empty. ``hash_bits`` shortens the hash, which only makes more
    different texts share a chain. Rows with a null key are left out.
    """
    docs = docs.where(F.col(key).isNotNull())
    spark = docs.sparkSession
    body = docs.select(F.col(key).alias("_key"), normalised(F.col(text)).alias("body"))
    # Shifted back and forth to keep the leading bits.
    hashed = F.shiftleft(F.shiftrightunsigned(F.xxhash64("body"), 64 - hash_bits), 64 - hash_bits)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    depth = (8 * PAGES_PER_TASK * tasks).bit_length()
    slot = F.shiftrightunsigned("hash", 64 - depth)
    entries = saved(body.select("_key", hashed.alias("hash"), F.unhex(F.sha2("body", 256)).alias("digest")))
    shared = broadcast_if_small(saved(entries.groupBy("hash").count().where("count > 1").select("hash")), "8")
    # At most 2 ** depth rows, whatever the number of documents.
    counts = {r[0]: r[1] for r in entries.join(shared, "hash", "left_semi").groupBy(slot).count().collect()}
    capacity = -(-sum(counts.values()) // (PAGES_PER_TASK * tasks)) or 1
    slots = spark.createDataFrame(directory(counts, depth, capacity), "slot long, bucket long, pages long")

    paged = (body.withColumn("hash", hashed).join(shared, "hash", "left_semi").withColumn("slot", slot).join(F.broadcast(slots), "slot")
             .withColumn("page", F.pmod(F.xxhash64("_key"), F.col("pages")))
             .repartition("bucket", "page"))
    chained = paged.groupBy("bucket", "page", "pages", "hash", "body").agg(
        F.min("_key").alias("keep_id"), F.count("*").alias("group_size"))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    single = chained.where("pages = 1").select("hash", digest, "keep_id", "group_size")
    spread = (chained.where("pages > 1").groupBy("hash", "body")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .select("hash", digest, "keep_id", "group_size"))
    found = entries.join(single.union(spread), ["hash", "digest"], "left").select(
        "_key", "digest", F.coalesce("keep_id", "_key").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"))
    return found.select(
        F.col("_key").alias(key), "keep_id", F.col("group_size").cast("long").alias("group_size"),
        (F.col("_key") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all ``documents`` with equal texts."""
    return exact_text_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
