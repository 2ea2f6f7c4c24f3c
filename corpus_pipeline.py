"""From raw documents to packed training sequences.

The stages drop toxic texts, keep one of each group of equal texts and then of near copies,
mask leaked credentials, and pack what is left into sequences of fixed length. Each stage gets
all rows that the stage before kept, as a table read from Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketsift.llm import exact_dedup, packing, secret_scan, simhash_dedup, toxicity
from ticketsift.session import shared_dir
from ticketsift.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows whose text is more likely harmless than toxic, by the table ``labels``. Empty texts stay."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"), toxicity.not_held_out(F.col("doc_id")))
    return model.score(docs).where("score < 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each distinct text, white space aside; null texts count as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of texts whose fingerprints are at most two bits apart."""
    return simhash_dedup.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All rows, with leaked credentials replaced in the text."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in a sequence of at most 2,048 tokens."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Tables between stages go to the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{number}")
            docs = spark.read.parquet(f"{folder}/{number}")
    return docs
