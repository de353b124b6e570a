"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept. All but the last
return documents with their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm.exact_text import exact_text_groups
from ordermill.llm.mixing import mixture
from ordermill.llm.near_text import near_text_groups
from ordermill.llm.packing import packed
from ordermill.llm.quality import resampled
from ordermill.sources.shared import shared_folder


def without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that no decision drops."""
    dropped = decisions.where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that importance resampling rejects."""
    return without_dropped(docs, resampled(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first of each group of equal texts."""
    return without_dropped(docs, exact_text_groups(docs))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first of each group of nearly equal texts."""
    return without_dropped(docs, near_text_groups(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their weights."""
    return mixture(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut documents into token pieces and place them in sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's rows are written to the shared
    folder and read again, so a lost executor never sets the run back by a stage."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, source_dir)
