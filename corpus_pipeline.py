"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is stored before the next
one starts. All but the last return documents with their given columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import exact, minhash, mixing, packing, quality
from slotcast.llm.tables import remove_table
from slotcast.llm.tokens import token_count
from slotcast.session import scratch_dir, table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact.drop_copies(docs, stored=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chooses documents so that domains, languages and sources get their target weights."""
    tokens = token_count(F.col("text"), os.environ["TOKENIZER_DIR"])
    return mixing.mix(docs, mixing.document_labels(), tokens=tokens).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into training windows."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents in sf_dir; only the last stage's result stays stored."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_table(spark, f"{folder}/{number - 1}")
    return docs
