"""People behind applications, movements of the pool, themes and condensed
texts. All names, addresses and texts in hand-built rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from talentscope.functions import text as T
from talentscope.operators import profiling as PR
from talentscope.operators import themes as TH
from talentscope.operators.movements import regional_pool_movements
from talentscope.operators.people import resolve_applicants
from talentscope.plans import queries as Q

EMAIL = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\n?")


def people_of(rows):
    """Applicant ids by walking from application to application."""
    by_trait, traits = defaultdict(set), defaultdict(set)
    for r in rows:
        name = (r.full_name or "").lower().strip()
        if r.emails and EMAIL.fullmatch(r.emails):
            traits[r.application_id].add(r.emails.lower().removesuffix("\n"))
        if name and r.mobile:
            traits[r.application_id].add((name, r.mobile))
        for t in traits[r.application_id]:
            by_trait[t].add(r.application_id)
    people = {}
    for start in sorted(traits):
        todo = [] if start in people else [start]
        while todo:
            one = todo.pop()
            if one not in people:
                people[one] = start
                todo += [other for t in traits[one] for other in by_trait[t]]
    sizes = Counter(people.values())
    return {(one, who, sizes[who]) for one, who in people.items()}


def test_chained_links_make_one_person(spark):
    rows = [(5, "a@x.org", " Ann Lee", "1"), (3, "A@X.org\n", "other", None), (9, None, "ann lee\t", "1"),
            (9, None, "ann lee\t", "1"), (2, "not an address", "ann lee", ""), (4, "not an address", None, "1"),
            (6, None, None, None), (7, None, " ", "8"), (8, None, "", "8")]
    apps = spark.createDataFrame(rows, "application_id long, emails string, full_name string, mobile string")
    got = resolve_applicants(apps).collect()
    assert sorted(map(tuple, got)) == [(2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (7, 7, 1), (8, 8, 1), (9, 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_match_a_walk(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    rows = Q.non_blank(Q.applications(spark, where)).select(
        "application_id", "emails", "full_name", "mobile").collect()
    got = [tuple(r) for r in Q.resolve_applicants(spark, where).collect()]
    assert len(got) == len(set(got)) and set(got) == people_of(rows)


def test_moves_between_months(spark):
    day = lambda month, d=5: dt.datetime(2024, month, d)
    apps = spark.createDataFrame(
        [(1, day(1), "kent", "x"), (2, day(2, 1), "kent", "x"), (3, day(1), None, None)],
        "application_id long, loaded_at timestamp, region string, summary string")
    for c in ("emails", "job_title", "locality"):
        apps = apps.withColumn(c, F.lit(None).cast("string"))
    apps = apps.withColumns({c: F.lit(None).cast("long") for c in ("years_experience", "salary")})
    changes = spark.createDataFrame(
        [(1, 1, "update", day(2), "Devon"), (2, 1, "update", day(3), "Kent"), (3, 1, "update", day(3, 6), "Devon"),
         (4, 2, "delete", day(3), None)],
        "change_id long, application_id long, op string, changed_at timestamp, region string")
    changes = changes.join(apps.drop("region", "loaded_at").where("false"), "application_id", "left")
    got = regional_pool_movements(apps, changes).orderBy("month", "region").collect()
    assert [(r.month.month, *r[1:]) for r in got] == [
        (1, "Kent", 0, 2, 0, 0, 0, 2),
        (2, "Devon", 0, 0, 1, 0, 0, 1), (2, "Kent", 2, 0, 0, 1, 0, 1),
        (3, "Devon", 1, 0, 0, 0, 0, 1), (3, "Kent", 1, 0, 0, 0, 1, 0)]


def test_changes_never_bring_in_missing_values(spark, small):
    rows = {(r.section, r.item): r for r in Q.profile_current_table(spark, small).collect()}
    current = Q.current_applications(spark, small)
    nulls = {c: n for c, n in PR.null_counts(current).collect()}
    assert {i: r.found for (s, i), r in rows.items() if s == "nulls"} == nulls
    assert all(r.introduced == 0 for (s, i), r in rows.items() if s == "nulls" or i == "blank")
    assert all(r.introduced is None for (s, _), r in rows.items() if s == "audit")
    assert rows["audit", "rows_before"].found == current.count()


def test_faults_of_changed_rows_are_counted(spark):
    schema = "application_id long, loaded_at timestamp, emails string, company_size string"
    loaded = spark.createDataFrame([(1, None, "a@x.org", "5"), (2, None, "bad", None), (3, None, "b@x.org", "1")], schema)
    current = spark.createDataFrame([(1, None, "bad", "5"), (2, None, "bad", None), (3, None, None, None)], schema)
    got = {(r.section, r.item): (r.found, r.introduced)
           for r in PR.profile_changed_table(current, loaded).collect()}
    assert got["nulls", "emails"] == (1, 1) and got["nulls", "company_size"] == (2, 1)
    assert got["invalid", "email"] == (2, 1) and got["invalid", "blank"] == (1, 1)
    assert got["audit", "blank_rows"] == (1, None)


def condensed(text, top):
    if text is None:
        return None
    found = [s.strip() for s in re.split(r"(?<=[.!?])(?=\s)", text)]
    words = [set(s.lower().translate(str.maketrans("", "", ".,:;")).split()) for s in found]
    ranked = [(-len(w & set(top)), len(s), i) for i, (s, w) in enumerate(zip(found, words)) if s]
    return found[min(ranked)[2]] if ranked else ""


def test_sentence_with_most_keywords(spark):
    texts = ["Welded pipe. I weld pipe, weld steel! Pipe?", "", None, " \n ", "... a", "one  two\tthree", "A.B c! ?"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.telling_sentence("t", ["i"], 3)).collect()]
    assert got == ["I weld pipe, weld steel!", "", None, "", "a", "one  two\tthree", "A.B c!"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_condensed_summaries_match_python(spark, data_root, folder):
    where = os.path.join(data_root, folder)
    texts = Q.text_applications(spark, where).select("application_id", "job_summary", "summary")
    tops = {r.application_id: r for r in Q.top_keywords(spark, where).collect()}
    expected = Counter((r[0], condensed(r[1], tops[r[0]].job_top), condensed(r[2], tops[r[0]].summary_top))
                       for r in texts.collect())
    assert Counter(map(tuple, Q.condense_summaries(spark, where).collect())) == expected


def test_planted_themes_are_found(spark):
    rng = random.Random(3)
    planted = [[f"{name}{i}" for i in range(10)] for name in ("farm", "army", "shop")]
    texts = [(i, rng.sample(planted[i % 4], 6) if i % 4 < 3 else [], rng.sample(range(40), 8)) for i in range(1200)]
    df = spark.createDataFrame([(i, own + [f"any{n}" for n in rest]) for i, own, rest in texts],
                               "id long, words array<string>")
    table, terms = TH.learn_themes(df, "words")
    assert sorted(map(sorted, terms)) == sorted(planted)
    assert [(r.theme, r.applications, r.share) for r in table.collect()] == [(n, 300, 0.25) for n in (1, 2, 3)]
    assert TH.learn_themes(df.where("false"), "words")[0].count() == 0


def test_themes_describe_most_applicants(spark, small):
    themes = Q.summary_topics(spark, small).collect()
    texts = [set(r[0]) for r in Q.TB.read_table(spark, small, "self_descriptions").distinct().select(
        T.keyword_words("description", Q.stopwords(spark, small))).collect() if r[0]]
    held = [[len(t & set(theme.terms)) >= 3 for t in texts] for theme in themes]
    assert [theme.applications for theme in themes] == [sum(h) for h in held]
    assert sum(map(any, zip(*held))) >= 0.7 * len(texts)
    holding = {w: {i for i, t in enumerate(texts) if w in t} for theme in themes for w in theme.terms}
    assert len(holding) == 10 * len(themes)
    for theme in themes:
        assert theme.share >= 0.01
        for a in theme.terms:
            for b in theme.terms:
                chance = len(holding[a]) * len(holding[b]) / len(texts)
                assert a == b or len(holding[a] & holding[b]) >= 2 * chance
