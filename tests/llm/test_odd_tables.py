"""Every operator and pipeline stage on tables with NULLs in any column, empty
and repeated texts, extra columns that clash with names used inside, and no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from talentscope.llm import bpe, exact_index, fingerprints, language, language_model, mixing, near_join, packing, quality, secrets, url_filter
from talentscope.llm.queries import URL_RULES, rank_file, word_vocabulary

CLASHING = ("id", "sha", "key", "row", "root", "group", "node", "shares", "tokens", "rate", "domain", "score", "label",
            "language", "bucket", "kind", "spans", "start", "length", "piece", "sequence_id", "offset", "value", "hash",
            "count", "class_id", "links", "copies", "size", "keep_id", "kept", "repeat", "host", "path", "verdict", "owner")
PROSE = "the crew checks each pump before the early shift and writes down what has to be mended in the yard"
ROWS = [(1, PROSE, "en", "a"), (1, PROSE, "en", "a"), (2, PROSE.upper(), None, None), (3, None, "en", None),
        (4, "", None, "a"), (5, " \n\t", "de", "b"), (6, "wort " * 30_000, "de", "b"), (None, "no number", "en", "b"),
        (None, None, None, None), (7, "é\x00 😀 token=abcdefgh12", "en", "a")]


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")
    return df.select("*", F.lit(1).alias("n_chars"), *[F.lit("extra").alias(c) for c in CLASHING]).cache()


def labels_of(docs):
    return docs.select("doc_id", F.when(F.col("doc_id") > 2, 1).otherwise(0).alias("quality"), F.lit(None).cast("int").alias("toxic"))


OPERATORS = {
    "mixing": lambda d: mixing.document_rates(d, d, "lang"),
    "near copies": near_join.near_groups,
    "secrets": secrets.secret_digest,
    "quality": lambda d: quality.score_quality(d, quality.train(d, labels_of(d))),
    "language": lambda d: language.identify(d, language.train(d)),
    "fingerprints": fingerprints.fingerprint_edits,
    "likelihood": lambda d: language_model.score_texts(d, F.col("doc_id") != 3),
    "exact copies": exact_index.group_copies,
    "word tokens": lambda d: bpe.decode_texts(bpe.encode_texts(d, word_vocabulary()), word_vocabulary()),
    "urls": lambda d: url_filter.judge_urls(d.withColumnsRenamed({"doc_id": "page_id", "text": "url"}), URL_RULES),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_per_row(docs, name):
    got = OPERATORS[name](docs).collect()
    assert sorted(str(r[0]) for r in got) == sorted(str(r[0]) for r in ROWS)
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_packing_places_every_row(docs):
    got = packing.pack_documents(docs, rank_file()).where("piece = 0").collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in ROWS)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_columns(spark, docs, tmp_path, name, stage):
    labels_of(docs).write.parquet(f"{tmp_path}/labels.parquet")
    left = stage(spark, docs, str(tmp_path))
    if name != corpus_pipeline.STAGES[-1][0]:
        assert left.columns == docs.columns
        assert {r.doc_id for r in left.collect()} <= {r[0] for r in ROWS}
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_packs_each_good_text(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    pieces = packed.select("doc_id").distinct()
    documents, labels = (spark.read.parquet(os.path.join(tiny, f"{t}.parquet")) for t in ("documents", "labels"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
    texts = documents.join(pieces, "doc_id").select(F.lower("text"))
    assert texts.count() == texts.distinct().count()
    good = labels.where("quality = 1").join(documents, "doc_id").dropDuplicates(["text"])
    assert good.join(pieces, "doc_id", "left_semi").count() > 0.8 * good.count()
