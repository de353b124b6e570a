"""Near-duplicate texts by SimHash and an inverted index over fingerprint bytes.

Each text becomes a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in at most ``distance`` bits are linked. Two fingerprints
that differ in d bits share at least 8 - d of their 8 bytes at the same
positions. The index therefore files every distinct fingerprint under each set
of 8 - d positional bytes it holds: two fingerprints meet in a list exactly
when their tally of shared positional bytes reaches that minimum. Pairs that
meet are then verified bit by bit. A list can't outgrow a task: what its bytes
leave open is d bytes, so for d = 2 it holds at most 65,536 fingerprints.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.links import components, spanning_links
from ordermill.sources.shared import saved

SEED = 42
CHUNK = 1 << 16  # shingles whose bits are counted at once
#: A-Z to lower case and all white space to a plain space.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\v\f\r", bytes(range(97, 123)) + b" " * 5)


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's SimHash as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), CHUNK):
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans[at:at + CHUNK]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans)).view(">i8")[0])


def fingerprints(docs: DataFrame, text: str, shingle: int):
    """Column with the fingerprint of each row's whole text."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(docs[text])


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (left, right) that connect the distinct ``fingerprint`` values of
    ``prints`` as all pairs within ``distance`` bits would."""
    sets = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in sets]
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few bytes, but each row is filed many times, so the rows are spread first.
    lists = (prints.repartition(tasks).select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("bytes"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(signed)])).alias("key"))
        .groupBy("key").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<left:long,right:long>>")
    def verified(members: pd.Series) -> pd.Series:
        def pairs(values):
            bits = np.asarray(values, np.int64).view(np.uint64)
            close = lambda i, others: np.bitwise_count(bits[others] ^ bits[i]) <= distance
            return [{"left": values[i], "right": values[j]} for i, j in spanning_links(len(bits), close)]

        return members.map(pairs)

    return lists.select(F.explode(verified("members")).alias("link")).select("link.*").distinct()


def near_text_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (16 hex digits), ``component_id``
    (smallest key reachable over links) and ``kept`` (the document is that one).

    Texts are compared whole, with A-Z in lower case and any run of ASCII white
    space as a separator. A text shorter than a shingle is one shingle; a null,
    empty or blank text has fingerprint 0 and links like any other. Equal
    fingerprints are folded into one entry before the index is built, so large
    groups of copies cost no more than one text. Rows with a null key are left out.
    """
    docs = docs.where(F.col(key).isNotNull())
    prints = saved(docs.select(F.col(key).alias("_key"),
                               fingerprints(docs, text, shingle).alias("fingerprint")))
    distinct = prints.groupBy("fingerprint").agg(F.min("_key").alias("first"))
    found = components(linked_fingerprints(distinct, distance), "left", "right")
    rooted = saved(distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                   .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id", (F.col("_key") == F.col("component_id")).alias("kept"))


def near_text_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all ``documents`` whose 3-word-shingle fingerprints differ in 2 bits or fewer."""
    return near_text_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
