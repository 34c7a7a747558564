"""Physical plans keep the properties the library is built around."""

from __future__ import annotations

import re

from talentscope.operators import reports as R
from talentscope.plans import cleaning as PL
from talentscope.plans import queries as Q


def _capture(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_plan_runs_no_python(spark, small):
    apps = Q.applications(spark, small)
    vocab = spark.createDataFrame([("construction", 1)], "word string, rank int")
    text = _capture(PL.clean_applications(apps, Q.stopwords(spark, small), vocab))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_keyword_digest_needs_no_shuffle(spark, small):
    df = Q.applications(spark, small).select("application_id", "job_summary", "summary")
    text = _capture(Q.TX.keyword_digest(
        df, (("job_summary", "a"), ("summary", "b")), Q.stopwords(spark, small)))
    assert "Exchange" not in text
    assert "ReadSchema: struct<application_id:bigint,job_summary:string,summary:string>" in text


def test_report_scan_is_pruned_and_filtered(spark, small):
    # Reports aggregate this profile; their own plans start from the
    # materialised aggregate, so the scan is checked here.
    text = _capture(R.applicant_profile(Q.applications(spark, small)))
    assert "IsNotNull(region)" in text
    read = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert read and all("loaded_at" not in r for r in read)


def test_stop_words_become_a_hash_set(spark, small):
    df = Q.applications(spark, small).select("summary")
    text = _capture(Q.TX.keyword_tokens(df, (("summary", "t"),), Q.stopwords(spark, small)))
    assert "INSET" in text


def test_building_the_cleaning_plan_runs_no_job_on_the_rows(spark, small):
    apps = Q.applications(spark, small)
    vocab = spark.createDataFrame([("construction", 1)], "word string, rank int")
    words = Q.stopwords(spark, small)
    tracker = spark.sparkContext.statusTracker()

    def jobs(action) -> int:
        before = len(tracker.getJobIdsForGroup(None))
        action()
        return len(tracker.getJobIdsForGroup(None)) - before

    fetch = jobs(lambda: vocab.orderBy("rank").limit(100).collect())
    # Building the plan fetches only the vocabulary.
    assert jobs(lambda: PL.clean_applications(apps, words, vocab)) == fetch


def test_rows_stay_in_place_when_industries_are_matched(spark, small, tmp_path):
    apps, words = Q.applications(spark, small), Q.stopwords(spark, small)
    _, matches = PL.match_industries(apps, words, str(tmp_path))
    text = _capture(PL.clean_applications(apps, words, matches=matches))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
