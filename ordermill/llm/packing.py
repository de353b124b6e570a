"""Best-fit packing of documents into training sequences, planned on lengths.

Where a piece goes depends only on its length, so the plan is made on the
histogram of lengths: longest first, each into the fullest sequence that still
has room. Sequences in the same state are handled as one run, so the plan stays
at a few rows per length for any number of documents. Every piece then takes
the planned slot with its rank among the pieces of its length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.spread import running_totals
from ordermill.sources.shared import saved

SEQUENCE = 1024
END_OF_TEXT = 2
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


#: Unicode's white space, in runs longer than the expression above can look back on.
LONG_BLANK = re.compile("(?<![{0}])[{0}]{{10000,}}+".format("\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))


@cache
def encoder(path: str, pattern: str = SPLIT) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, in a faster implementation.

    Its vocabulary spells bytes as printable characters: printable Latin-1
    stands for itself, every other byte for a character from U+0100 on. Ids
    follow the order of the merges, which is all that encoding needs. The file's
    added tokens, such as an end mark, are found in texts before anything else.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i
             for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def token_ids(path: str, text: str) -> list[int]:
    """The ids that ``tokenizers`` gives for ``text`` without special tokens around it."""
    coder, ids, at = encoder(path), [], 0
    for blank in LONG_BLANK.finditer(text):
        # The last blank belongs to what follows, if that isn't the end or an added token.
        after = text[blank.end():blank.end() + 100]
        end = blank.end() - (after != "" and not after.startswith(tuple(coder.special_tokens_set)))
        ids += coder.encode(text[at:blank.start()], allowed_special="all")
        ids += encoder(path, r"[\s\S]++").encode_ordinary(text[blank.start():end])
        at = end
    return ids + coder.encode(text[at:], allowed_special="all")


def pieces(docs: DataFrame, key: str, text: str, tokenizer: str, size: int, end: int) -> DataFrame:
    """The token pieces of each document: ``_key``, piece, start, length, ids_crc32.

    Only a document of more than ``size`` tokens is cut; its first piece takes
    what is left over, the others are full.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body in zip(batch["_key"], batch["text"], strict=True):
                ids = np.array([*token_ids(tokenizer, body or ""), end], "<u4")
                bounds = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["_key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    # Keys travel as text, since pandas has no whole numbers beside nulls.
    return docs.select(F.col(key).cast("string").alias("_key"), F.col(text).alias("text")).mapInPandas(
        cut, "_key string, piece int, start long, length long, ids_crc32 long").withColumn("_key", F.col("_key").cast(kind))


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first: runs of (length, first rank, count, sequence, per sequence, offset).

    The piece with rank r of a run goes to sequence + (r - first) // per, at
    offset + ((r - first) % per) * length.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, count)
    runs, used = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        for free in [*sorted(f for f in room if f >= length), size]:
            per = free // length
            while left and (free == size or room.get(free)):
                if room.get(free):
                    first, many = room[free].pop()
                else:
                    first, many = used, -(-left // per)
                    used += many
                full = min(many, left // per)
                parts = [(first, full, per)] if full else []
                if full < many and left > full * per:
                    parts.append((first + full, 1, left - full * per))
                for start, several, each in parts:
                    runs.append((length, rank, several * each, start, each, size - free))
                    rank, left = rank + several * each, left - several * each
                    room.setdefault(free - each * length, []).append((start, several))
                taken = sum(p[1] for p in parts)
                if taken < many:
                    room.setdefault(free, []).append((first + taken, many - taken))
            if not left:
                break
    return runs


def packed(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
           size: int = SEQUENCE, end: int = END_OF_TEXT) -> DataFrame:
    """One row per piece: ``key``, piece, start, length, ids_crc32, sequence_id, offset.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read. Each document ends with the token ``end``; a null or empty text is
    that token alone. Documents may repeat, and those with a null key are packed like any others.
    """
    # Saved first, because sorting into ranges reads its input twice.
    cut = saved(pieces(docs, key, text, tokenizer, size, end))
    rows = saved(running_totals(cut.withColumn("_one", F.lit(1)), "_one", ["_key", "piece"], ["length"], "rank"))
    counts = {r[0]: r[1] for r in rows.groupBy("length").count().collect()}  # at most `size` rows
    runs = docs.sparkSession.createDataFrame(
        plan(counts, size), "length long, first long, count long, sequence long, per long, base long")
    step = F.col("rank") - F.col("first")
    return (rows.join(F.broadcast(runs), "length").where((step >= 0) & (step < F.col("count")))
            .select(F.col("_key").alias(key), "piece", "start", "length", "ids_crc32",
                    (F.col("sequence") + F.floor(step / F.col("per"))).alias("sequence_id"),
                    (F.col("base") + step % F.col("per") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packed(spark.read.parquet(f"{source_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
