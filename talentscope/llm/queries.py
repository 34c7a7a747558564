"""Training-text jobs over a folder of tables: each reads its whole table and
applies one operator with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, exact_index, fingerprints, language, language_model, mixing, near_join, packing, quality, secrets, url_filter

#: Where URLs are known to be wanted or not; spelling decides elsewhere.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))
#: Tokens of one training sequence.
SEQUENCE_TOKENS = 2048


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(folder: str | None = None) -> str:
    """The byte-level vocabulary's rank file, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_vocabulary(folder: str | None = None) -> str:
    """The vocabulary of lower-case words and their parts, by default in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(folds: int) -> Column:
    """A fixed fold from 0 to ``folds - 1`` for each document."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl: a verdict for every URL, by rule or by spelling."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, with counts and places."""
    return secrets.secret_digest(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity fingerprints of every document and of an edited version."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), rank_file(), SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_index.group_copies(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is as training text, from labels of some.

    One fold in four is held out: neither its labels nor its texts are learnt.
    """
    docs = _table(spark, folder, "documents")
    held_out = fold(4) == 2
    model = quality.train(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four folds in five."""
    docs = _table(spark, folder, "documents")
    held_out = fold(5) == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near copies and its number of links."""
    return near_join.near_groups(_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How expected every text is, by models learnt from four folds in five."""
    held_out = fold(5) == 1
    scores = language_model.score_texts(_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that languages are mixed more evenly."""
    docs = _table(spark, folder, "documents")
    return mixing.document_rates(docs, docs, "lang")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many word-level tokens every document has, with digests of its token
    ids and of the text they decode to, to compare corpora without moving them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, word_vocabulary())
    return bpe.decode_texts(encoded, word_vocabulary()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
