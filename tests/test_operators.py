"""Operators on small hand-built tables with awkward rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from talentscope.operators import cleaning as CL
from talentscope.operators import profiling as PR
from talentscope.operators import reports as R
from talentscope.operators import text as TX
from talentscope.operators.classification import categorize, match_vocabulary
from talentscope.operators.ranking import (rank_by_count, sequence_rank, top_k,
                                           top_k_per_group)
from talentscope.operators.validation import quarantine_split

from .compare import bag

SCHEMA = ("application_id bigint, full_name string, mobile string, industry string, "
          "emails string, company_size string, company_founded string, job_title string, "
          "years_experience int, salary bigint, loaded_at timestamp")


def rows_df(spark, rows):
    """Applications built by the tests; names and contacts are made up."""
    return spark.createDataFrame(rows, SCHEMA)


def test_blank_rows_profile_and_audit(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    df = rows_df(spark, [
        (1, None, None, None, None, None, None, None, None, None, t),   # blank
        (2, "", None, None, None, None, None, None, None, None, t),     # '' is a value
        (3, None, "07000", None, None, None, None, None, None, None, t),  # only a dropped column
        (3, None, "07000", None, None, None, None, None, None, None, t),  # its copy
        (4, None, None, None, None, None, None, None, None, None, t),   # blank
    ])
    kept = CL.drop_empty_rows(df)
    assert sorted(r[0] for r in kept.collect()) == [2, 3, 3]
    audit = PR.cleaning_audit(df, drop=["mobile", "not_there"]).first()
    assert (audit.rows_before, audit.blank_rows, audit.rows_after) == (5, 2, 3)
    assert (audit.columns_before, audit.columns_removed, audit.columns_after) == (11, 1, 10)
    nulls = dict(PR.null_counts(df).collect())
    assert nulls["full_name"] == 4 and nulls["application_id"] == 0 and nulls["mobile"] == 3
    nulls2, audit2 = PR.raw_profile(df, drop=["mobile", "not_there"])
    assert dict(nulls2.collect()) == nulls and audit2.first() == audit


def test_drop_columns_ignores_absent_and_keeps_order(spark):
    df = spark.createDataFrame([(1, "a", "b", "c")], "id long, `a.b` string, `c d` string, e string")
    out = CL.drop_columns(df, ["c d", "zz"])
    assert out.columns == ["id", "a.b", "e"]
    assert CL.drop_empty_columns(df.where("false")).columns == []


def test_fill_missing_only_strings(spark):
    df = spark.createDataFrame([(None, None, "")], "a string, b int, c string")
    assert CL.fill_missing(df).first() == (("Unknown", None, ""))


def test_drop_empty_columns(spark):
    df = spark.createDataFrame([(1, None, ""), (2, None, None)], "id long, empty string, blank string")
    assert CL.drop_empty_columns(df).columns == ["id", "blank"]


def test_vocabulary_threshold_and_digits(spark):
    rows = [("Mining mining mining mining mining",), ("Fishery",)] * 1 + [("123",)] * 5 + \
           [("fishery",)] * 3 + [(None,), ("",)]
    df = spark.createDataFrame(rows, "industry string")
    vocab = TX.learn_vocabulary(df, stopwords=["and"]).collect()
    assert [(r.word, r.occurrences, r.rank) for r in vocab] == [("mining", 5, 1)]


def test_sequence_rank_matches_sorting(spark):
    random.seed(3)
    data = [(f"w{random.randint(0, 500)}", random.randint(1, 20)) for _ in range(3000)]
    data = list({w: (w, n) for w, n in data}.values())
    df = spark.createDataFrame(data, "word string, occurrences long")
    got = {r.word: r.rank for r in sequence_rank(df, [F.desc("occurrences"), F.asc("word")],
                                                 partitions=7).collect()}
    expected = {w: i + 1 for i, (w, _) in enumerate(sorted(data, key=lambda x: (-x[1], x[0])))}
    assert got == expected


def test_rank_by_count_shares_ranks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1)], "k string, n long")
    got = {r.k: r.rank for r in rank_by_count(df, "n").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_top_k_per_group_salted_matches_brute_force(spark):
    random.seed(5)
    data = [(random.choice("xyz"), f"i{random.randint(0, 300)}", random.randint(1, 9))
            for _ in range(2000)]
    data = list({(g, i): (g, i, n) for g, i, n in data}.values())
    df = spark.createDataFrame(data, "g string, item string, n long")
    got = top_k_per_group(df, ["g"], [F.desc("n"), F.asc("item")], 4, salt_by="item", salts=5)
    expected = []
    for g in "xyz":
        items = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:4]
        expected += [(g, i, n, r + 1) for r, (_, i, n) in enumerate(items)]
    assert bag(got.select("g", "item", "n", "rank").collect()) == bag(expected)
    head = top_k(df, [F.desc("n"), F.asc("g"), F.asc("item")], 3).collect()
    assert [r["rank"] for r in head] == [1, 2, 3]


def test_match_vocabulary_substrings_and_empty(spark):
    df = spark.createDataFrame([(1, "Shipbuilding"), (2, "R&D"), (3, "Standard"), (4, None),
                                (5, ""), (6, "Oil")], "id long, industry string")
    vocab = spark.createDataFrame([("building", 1), ("rd", 2), ("ship", 3)], "word string, rank int")
    got = dict(match_vocabulary(df, vocab).select("id", "matched_industry").collect())
    assert got == {1: "building", 2: None, 3: "rd", 4: None, 5: None, 6: None}
    empty = vocab.where("false")
    out = match_vocabulary(df, empty)
    assert out.count() == 6 and out.where(F.col("matched_industry").isNotNull()).count() == 0


def test_categorize_priority_ties(spark):
    df = spark.createDataFrame([(1, "Logistics and ELECTRICAL manufacturing"), (2, "x")],
                               "id long, industry string")
    groups = spark.createDataFrame(
        [("manufacturing", "Manufacturing", 8), ("electrical", "Electrical", 8),
         ("logistics", "Transport", 25), ("logistics", "Services", 40)],
        "keyword string, category string, priority int")
    got = dict(categorize(df, groups).select("id", "category").collect())
    assert got == {1: "Electrical", 2: None}


def test_quarantine_reasons(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    df = rows_df(spark, [
        (1, "x" * 35, None, None, "bad", "1,000", "99", None, None, None, t),
        (2, "Ok Name", None, None, None, None, None, "y" * 40 + "!", None, None, t),
        (3, None, None, None, None, None, None, None, None, None, t),
    ])
    valid, bad = quarantine_split(df)
    reasons = dict(bad.collect())
    assert reasons == {1: ["email", "company_size", "company_founded", "full_name_length"],
                       3: ["blank"]}
    assert [r[0] for r in valid.collect()] == [2]


def test_band_edges_and_published_shares(spark):
    apps = spark.createDataFrame(
        [(i, 5 if i < 3 else 10, 70000 if i < 2 else 69999) for i in range(5)] + [(9, None, None)],
        "application_id long, years_experience int, salary bigint")
    exp = {r.band_start: r.applications for r in R.experience_bands(apps).collect()}
    assert exp == {5: 3, 10: 2, None: 1}
    sal = {r.band_start: r.applications for r in R.salary_bands(apps).collect()}
    assert sal == {70000: 2, 55000: 3, None: 1}
    region = spark.createDataFrame([("Greater London",)] * 971 + [("Other",)] * (3270 - 971),
                                   "region string")
    share = {r.region: round(r.share * 100) for r in R.region_share(region).collect()}
    assert share["Greater London"] == 30
    gender = spark.createDataFrame([("Male",)] * 1719 + [("Female",)] * 1551, "gender string")
    pct = {r.gender: r.percent for r in R.gender_split(gender).collect()}
    assert pct == {"Male": 53, "Female": 47}


def test_results_do_not_depend_on_partitioning(spark, small):
    from talentscope.plans import queries as Q
    apps = Q.applications(spark, small)
    one = R.site_scorecard(R.applicant_profile(apps.coalesce(1))).collect()
    many = R.site_scorecard(R.applicant_profile(apps.repartition(13))).collect()
    assert bag(one) == bag(many)


def test_optional_subsets_and_required_columns(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    df = rows_df(spark, [
        (1, "Ann Lee", None, "Oil", None, None, None, None, None, None, t),
        (2, None, "0700", None, None, None, None, None, None, None, t),
    ])
    assert [r[0] for r in CL.drop_empty_rows(df, subset=["full_name", "industry"]).collect()] == [1]
    from talentscope.operators.validation import drop_invalid_rows
    assert [r[0] for r in drop_invalid_rows(df, required=["industry"]).collect()] == [1]
    words = spark.createDataFrame([(["oil", "and", "gas"],)], "tokens array<string>")
    got = TX.remove_stopwords(words, stopwords=["and"], extra=["gas"]).first()["words"]
    assert got == ["oil"]


def test_vocabulary_order_by_occurrences_equals_rank(spark, small):
    from talentscope.plans import queries as Q
    apps = Q.applications(spark, small).select("application_id", "industry")
    words = Q.stopwords(spark, small)
    ranked = TX.learn_vocabulary(apps, stopwords=words)
    unranked = TX.learn_vocabulary(apps, stopwords=words, ranked=False)
    assert "rank" not in unranked.columns
    a = match_vocabulary(apps, ranked).collect()
    b = match_vocabulary(apps, unranked).collect()
    assert bag(a) == bag(b)
