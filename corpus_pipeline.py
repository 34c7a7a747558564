"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the
last return the columns of ``documents``. :func:`run` writes each result to the
shared work folder and reads it back as the next stage's documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from talentscope.llm import exact_index, mixing, near_join, packing, quality
from talentscope.llm.queries import SEQUENCE_TOKENS, rank_file
from talentscope.session import work_path, write_and_read


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.train(docs, labels)
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_index.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return near_join.drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of rarer languages so that the mix is more even."""
    return mixing.mix(docs, docs, "lang")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return packing.pack_documents(docs, rank_file(), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = work_path(spark, f"corpus-{uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{base}/{number}")
    return docs
