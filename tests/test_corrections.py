"""Hand-built cases: exact halves, deletes that carry values, reviewers."""

from __future__ import annotations

import datetime as dt

from talentscope.operators import changes as CH
from talentscope.operators import labels as LB
from talentscope.operators import reports as R


def test_percent_rounds_exact_halves_up(spark):
    apps = spark.createDataFrame([("Female" if i < 29 else "Male",) for i in range(200)], "gender string")
    assert {r.gender: r.percent for r in R.gender_split(apps).collect()} == {"Female": 15, "Male": 86}


def test_delete_keeps_the_fields_before_it(spark):
    day = dt.datetime(2024, 1, 1)
    apps = spark.createDataFrame([(1, day, "Cook")], "application_id long, loaded_at timestamp, job_title string")
    feed = spark.createDataFrame([(1, 1, "delete", day + dt.timedelta(1), day + dt.timedelta(1), "CHANGED")],
                                 "change_id long, application_id long, op string, changed_at timestamp, received_at timestamp, job_title string")
    rows = CH.application_history(apps, feed, fields=["job_title"]).collect()
    assert sorted((r.is_deleted, r.job_title) for r in rows) == [(False, "Cook"), (True, "Cook")]


def test_reviewers_are_compared_with_each_other(spark):
    day = dt.datetime(2024, 1, 1)
    labels = spark.createDataFrame([(1, "A", "x", day), (1, "A", "y", day), (2, "A", "x", day), (2, "B", "y", day), (3, "A", "z", day)],
                                   "application_id long, category string, labelled_by string, labelled_at timestamp")
    groups = spark.createDataFrame([("a", "A", 1), ("b", "B", 2)], "keyword string, category string, priority int")
    got = {r.labelled_by: tuple(r)[1:] for r in LB.reviewer_scores(labels, groups).collect()}
    assert got == {"x": (2, 2, 1, 0.5), "y": (2, 2, 1, 0.5), "z": (1, 0, 0, None)}
