"""Approximate and learnt queries checked against exact brute force and
held-out data."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from talentscope.functions import text as T
from talentscope.functions.validation import email_address
from talentscope.operators import reports as R
from talentscope.operators import sketches as SK
from talentscope.operators.common import distinct_applications
from talentscope.operators.labels import label_agreement
from talentscope.plans import queries as Q


def exact_pairs(sets: dict, threshold: float):
    ids = sorted(k for k, s in sets.items() if len(s) >= 5)
    vocab = {w: i for i, w in enumerate(sorted({w for k in ids for w in sets[k]}))}
    m = np.zeros((len(ids), len(vocab)), dtype=np.float64)
    for r, k in enumerate(ids):
        m[r, [vocab[w] for w in sets[k]]] = 1
    inter = m @ m.T
    sizes = m.sum(axis=1)
    union = sizes[:, None] + sizes[None, :] - inter
    sim = inter / union
    out = {}
    for a, b in zip(*np.nonzero(np.triu(sim >= threshold - 1e-9, k=1))):
        out[(ids[a], ids[b])] = float(sim[a, b])
    return out


def test_near_duplicates_on_planted_sets(spark):
    random.seed(11)
    words = [f"w{i}" for i in range(400)]
    sets = {}
    for k in range(300):
        sets[k] = set(random.sample(words, random.randint(4, 30)))
    for k in range(300, 360):  # near copies of earlier sets
        base = set(sets[k - 300])
        base.discard(next(iter(base)))
        sets[k] = base | {"extra"}
    sets[400] = set(sets[5])  # exact copy
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "k long, w array<string>")
    got = {(r.key_a, r.key_b): r.similarity
           for r in SK.near_duplicate_sets(df, "k", "w").collect()}
    exact = exact_pairs(sets, 0.8)
    assert all(abs(got[p] - exact[p]) < 1e-9 for p in got if p in exact)
    assert all(s >= 0.8 for s in got.values())
    assert len(set(exact) - set(got)) <= 0.05 * len(exact)
    assert (5, 400) in got and got[(5, 400)] == 1.0


def test_near_duplicate_summaries_recall(spark, small):
    got = {(r.application_id_a, r.application_id_b): r.similarity
           for r in Q.near_duplicate_summaries(spark, small).collect()}
    apps = distinct_applications(Q.applications(spark, small), ["summary"])
    rows = apps.select("application_id", T.keyword_words("summary", Q.stopwords(spark, small))
                       .alias("t")).collect()
    exact = exact_pairs({r.application_id: set(r.t) for r in rows}, 0.8)
    assert all(a < b for a, b in got)
    assert all(s >= 0.7 for s in got.values())
    missing = set(exact) - set(got)
    assert len(missing) <= 0.05 * max(len(exact), 1)


def test_heavy_hitter_error_bound(spark):
    random.seed(2)
    items = [f"k{min(int(random.paretovariate(1.2)), 5000)}" for _ in range(40000)]
    df = spark.createDataFrame([(i,) for i in items], "item string").repartition(5)
    est = dict(SK.heavy_hitters(df, "item", capacity=50).collect())
    from collections import Counter
    true = Counter(items)
    bound = len(items) / 51
    for k, v in est.items():
        assert true[k] - bound <= v <= true[k]
    for k, n in true.items():
        if n > bound:
            assert k in est


def test_approx_keyword_trends_bounds(spark, small):
    approx = Q.approx_keyword_trends(spark, small).collect()
    kw = Q.application_keywords(spark, small)
    n = kw.count()
    exact = dict(kw.select(F.explode("keywords").alias("k")).groupBy("k").count().collect())
    tenth = sorted(exact.values(), reverse=True)[9]
    got = {r.keyword: r.applications for r in approx}
    assert len(approx) == 10 and [r["rank"] for r in approx] == list(range(1, 11))
    assert all(abs(v - exact[k]) <= 0.01 * n for k, v in got.items())
    assert all(k in got for k, v in exact.items() if v > tenth + 0.02 * n)


def test_approx_people_and_quantiles(spark, small):
    apps = R.applicant_profile(Q.applications(spark, small), extra=["emails"])
    exact = dict(apps.groupBy("region").agg(F.countDistinct(email_address("emails"))).collect())
    for r in Q.approx_distinct_applicants_by_region(spark, small).collect():
        assert abs(r.people - exact[r.region]) <= 0.05 * exact[r.region]
    values = {}
    for r in apps.where(F.col("salary").isNotNull()).select("region", "salary").collect():
        values.setdefault(r.region, []).append(r.salary)
    for r in Q.approx_salary_quantiles_by_region(spark, small).collect():
        v = values.get(r.region, [])
        assert r.salaried == len(v)
        for q, p in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not v:
                assert p is None
                continue
            assert p in v
            assert sum(x < p for x in v) <= (q + 0.01) * len(v)
            assert sum(x <= p for x in v) >= (q - 0.01) * len(v)


def test_industry_classifier_held_out(spark, small):
    pred = Q.industry_classifier(spark, small)
    labels = label_agreement(spark.read.parquet(f"{small}/industry_labels.parquet"),
                             Q.industry_groups(spark, small))
    check = (pred.join(labels.where((F.col("application_id") % 5 == 0) & F.col("agreed")),
                       "application_id")
             .agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0])
    assert check >= 0.8
    apps = distinct_applications(Q.applications(spark, small))
    assert pred.count() == apps.count() == pred.select("application_id").distinct().count()


def test_salary_model_held_out(spark, small):
    pred = Q.salary_model(spark, small)
    apps = Q.profile(spark, small)
    test = (apps.join(pred, "application_id")
            .where((F.col("application_id") % 5 == 0) & F.col("salary").between(10000, 500000)
                   & F.col("years_experience").between(0, 60)))
    mean = test.agg(F.avg("salary")).first()[0]
    sse, sst = test.agg(F.sum((F.col("salary") - F.col("predicted_salary")) ** 2),
                        F.sum((F.col("salary") - F.lit(mean)) ** 2)).first()
    assert 1 - sse / sst >= 0.5


def union_find_groups(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_groups_match_union_find(spark):
    from talentscope.operators.graphs import connected_groups
    random.seed(4)
    pairs = [(i, i + 1) for i in range(0, 60)]            # one long chain
    pairs += [(random.randint(100, 400), random.randint(100, 400)) for _ in range(250)]
    pairs += [(1000, 1000), (1001, 1002)]                  # a self pair and a lone pair
    df = spark.createDataFrame(pairs, "a long, b long")
    got = dict(connected_groups(df, "a", "b").collect())
    expected = union_find_groups([p for p in pairs if p[0] != p[1]])
    assert got == expected


def test_connected_groups_follow_long_shuffled_chains(spark):
    from talentscope.operators.graphs import connected_groups
    order = list(range(3000))
    random.Random(5).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    got = connected_groups(chain, "a", "b", max_rounds=12).collect()
    assert len(got) == 3000 and {r.group for r in got} == {0}


def test_many_copies_form_one_group(spark):
    text = [f"word{i}" for i in range(20)]
    rows = spark.range(100_000).select("id", F.lit(text).alias("words"))
    edited = spark.createDataFrame([(200_000, text[:19]), (200_001, ["else"] * 9), (200_002, None)],
                                   "id long, words array<string>")
    groups = SK.near_duplicate_groups(rows.union(edited), "id", "words")
    assert groups.groupBy("group_id", "group_size").count().collect() == [(0, 100_001, 100_001)]


def test_unlike_sets_that_share_common_words_are_ruled_out_early(spark):
    rng = np.random.default_rng(3)
    common = np.arange(1, 41)
    sets = [[f"c{w}" for w in common[rng.random(40) < 0.85]] + [f"r{w}" for w in rng.integers(0, 10**6, 14)]
            for _ in range(4000)]
    sets += [s[:-1] + ["edited"] for s in sets[:50]]
    df = spark.createDataFrame(list(enumerate(sets)), "id long, words array<string>")
    rows = (df.selectExpr("id set_id", "transform(words, w -> xxhash64(w)) set")
            .mapInArrow(SK._band_rows(20, 5), "bucket long, set_id long, size int, low long, high long")
            .repartition(4, "bucket").sortWithinPartitions("bucket", "size").cache())
    met = rows.groupBy("bucket").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    close = {tuple(sorted(r)) for r in rows.mapInArrow(SK._close_pairs(0.8), "a long, b long").collect()}
    assert {(k, 4000 + k) for k in range(50)} <= close
    assert len(close) < met / 100


def test_repeated_rows_count_once(spark):
    df = spark.createDataFrame([(k, [f"w{i}" for i in range(9)]) for k in (1, 1, 2, 2, 2)],
                               "id long, words array<string>")
    assert [tuple(r) for r in SK.near_duplicate_sets(df, "id", "words").collect()] == [(1, 2, 1.0)]
    assert {tuple(r) for r in SK.near_duplicate_groups(df, "id", "words").collect()} == {(1, 1, 2), (2, 1, 2)}


def test_near_duplicate_groups_cover_pairs(spark, small):
    pairs = [(r.application_id_a, r.application_id_b)
             for r in Q.near_duplicate_summaries(spark, small).collect()]
    rows = Q.near_duplicate_groups(spark, small).collect()
    expected = union_find_groups(pairs)
    assert {r.application_id: r.group_id for r in rows} == expected
    from collections import Counter
    sizes = Counter(expected.values())
    assert all(r.group_size == sizes[r.group_id] for r in rows)
