"""Learnt models and joins: held-out accuracy, brute force, odd rows."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentscope.llm import language, language_model, mixing, near_join, quality


@pytest.fixture(scope="module")
def documents(spark, small):
    return spark.read.parquet(os.path.join(small, "documents.parquet")).cache()


def low(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


ODD = [(-1, None), (-2, ""), (-3, "..."), (-4, "one"), (-4, "one"), (None, "one two")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string")


def test_quality_on_held_out_labels(spark, documents, odd, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = quality.train(docs.where(~held_out), labels.where(~held_out))
    scored = quality.score_quality(docs.where(held_out), model).join(labels, "doc_id")
    right = (F.col("score") >= quality.GOOD) == (F.col("quality") == 1)
    assert scored.select(F.avg(right.cast("int"))).first()[0] > 0.96
    assert quality.score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert quality.keep_good(odd, model).columns == odd.columns


def test_quality_is_learnt_where_every_text_has_a_label(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    docs = docs.join(labels.select("doc_id"), "doc_id", "left_semi")
    scored = quality.score_quality(docs, quality.train(docs, labels)).join(labels, "doc_id")
    assert scored.select(F.avg(((F.col("score") >= quality.GOOD) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.96


def test_quality_sums_up_all_texts(spark, documents):
    import numpy as np
    import pyarrow as pa
    texts = [r.text or "" for r in documents.select("text").union(spark.createDataFrame(ODD, "doc_id long, text string").select("text")).collect()]
    expected = quality.Moments.of(quality.features(pa.array(texts)))
    got = quality.moments(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    assert got.n == len(texts)
    assert np.allclose(got.sums, expected.sums) and np.allclose(got.products, expected.products)


def test_quality_fit_finds_the_least_risk():
    import numpy as np
    draw = np.random.default_rng(7)
    rows = np.zeros((4000, quality.FEATURES), np.float32)
    rows[:, :3] = draw.normal(0.5, 0.1, (4000, 3))
    rows[:1600, 0] += 0.2  # the good ones
    model = quality.fit(rows[:800], quality.Moments.of(rows), 0.4, penalty=0)
    z = np.column_stack([np.clip((rows - model.middle) / model.spread, -8, 8)[:, :3], np.ones(4000)])
    # Where the risk isn't negative, squared loss has its least value in closed form.
    least = np.linalg.solve(z.T @ z / 4000, 2 * 0.4 * z[:800].mean(0) - z.mean(0))
    assert np.allclose(np.append(model.weights[:3], model.bias), least, atol=0.02)


def test_quality_without_labels_is_the_prior(documents):
    model = quality.train(documents.limit(0), documents.limit(0).select("doc_id", F.lit(1).alias("quality")))
    assert {r.score for r in quality.score_quality(documents.limit(3), model).collect()} == {0.5}


def test_language_on_held_out_texts(documents, odd):
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    model = language.train(documents.where(~held_out))
    got = language.identify(documents.where(held_out), model).join(documents, "doc_id")
    assert got.select(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.98
    names = {r.doc_id: r.language for r in language.identify(odd, model).collect()}
    assert names[-1] == names[-2] == names[-3] == "und" and names[-4] in model.languages
    assert {r.language for r in language.identify(odd, None).collect()} == {"und"}


def test_letters_beyond_16_bits_are_letters(spark):
    adlam = "".join(map(chr, range(0x1E922, 0x1E93A)))  # made up from the script's letters
    texts = [(i, f"{adlam[i % 9:i % 9 + 9]} {adlam[i % 5:]}", "ff") for i in range(40)] + [(i, f"the crew checks pump {i}", "en") for i in range(40, 80)]
    model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, adlam), (2, "\U0001F914"), (3, "the pump"), (4, adlam.upper())], "doc_id long, text string")
    assert {r.doc_id: r.language for r in language.identify(asked, model).collect()} == {1: "ff", 2: "und", 3: "en", 4: "ff"}


def test_next_character_chances_sum_to_one():
    import pyarrow as pa

    found, n = np.unique(language.codes(pa.array(["abba abc", "cab"]))[0], return_counts=True)
    model = language.fit(["x"], [(found, n)])
    context = found[3] >> np.uint64(16) << np.uint64(16)
    letters = np.array([ord(c) for c in "abc "], np.uint64)
    total = np.exp(model.log_chances((context << np.uint64(0)) | letters)[:, 0]).sum()
    assert 0.75 < total <= 1.0001  # the rest is left to unseen characters


def test_near_copies_match_brute_force(spark, documents):
    base = " ".join(f"w{i}" for i in range(60))
    planted = [(10_000 + i, base.replace(f"w{i} ", "edited ")) for i in range(0, 40, 8)] + [(10_100, base), (10_101, base.upper()), (10_102, None), (10_103, "")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id long, text string")).cache()
    sets = {r.doc_id: frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := low(r.text).split()) else None
            for r in docs.collect()}
    texts = {r.doc_id: low(r.text) for r in docs.collect()}
    ids, links, root = sorted(sets), Counter(), {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, i in enumerate(ids):
        for j in ids[:k]:
            common = len(sets[i] & sets[j]) if sets[i] and sets[j] else 0
            if texts[i] == texts[j] or common and 10 * common >= 8 * (len(sets[i]) + len(sets[j]) - common):
                links.update((i, j))
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    got = {r.doc_id: r for r in near_join.near_groups(docs).collect()}
    assert {i: (got[i].class_id, got[i].links) for i in ids} == {i: (top(i), links[i]) for i in ids}
    left = near_join.drop_near_copies(docs)
    assert sorted(r.doc_id for r in left.collect()) == sorted({top(i) for i in ids})


def test_pairs_across_blocks_are_found_once(spark, monkeypatch):
    monkeypatch.setattr(near_join, "BLOCK_TEXTS", 7)
    base = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(i, f"{base} tail{i}") for i in range(40)], "doc_id long, text string")
    assert {(r.class_id, r.links) for r in near_join.near_groups(docs).collect()} == {(0, 39)}


def test_likelihood_base_is_exact_and_context_helps(spark, documents, odd):
    docs = documents.select("doc_id", "text").union(odd.where("doc_id < -4 or doc_id > -4"))
    held_out = F.pmod("doc_id", F.lit(5)) == 1
    rows = docs.collect()
    counts = Counter(w for r in rows if r.doc_id % 5 != 1 for w in [*low(r.text).split(), None])
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in language_model.score_texts(docs, ~held_out).collect()}
    assert len(got) == len(rows)
    for r in rows:
        tokens, g = [*low(r.text).split(), None], got[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        assert (g.n_tokens, g.n_known, g.train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), n)
        assert g.base_score == pytest.approx(base, abs=1e-6) and g.score < 0
    unseen = [g for i, g in got.items() if i % 5 == 1]
    assert sum(g.score for g in unseen) > 0.9 * sum(g.base_score for g in unseen)
    assert language_model.score_texts(docs.limit(0), ~held_out).count() == 0


def test_likelihood_matches_brute_force(spark):
    texts = ["a b c a b", "a b d", "b c a b c", "c", "a b c e", "b a b x"]
    counts = [Counter(), Counter(), Counter()]
    streams = [[None, *t.split(), None] for t in texts]
    for s in streams[:4]:
        for k in range(1, len(s)):
            counts[0][s[k]] += 1
            counts[1][s[k - 1], s[k]] += 1
            if k > 1:
                counts[2][s[k - 2], s[k - 1], s[k]] += 1

    def chance(gram):
        if len(gram) == 1:
            return (counts[0][gram[0]] + 0.5) / (sum(counts[0].values()) + 0.5 * (len(counts[0]) + 1))
        after = [n for g, n in counts[len(gram) - 1].items() if g[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        return (max(counts[len(gram) - 1][gram] - 0.75, 0) + 0.75 * len(after) * chance(gram[1:])) / sum(after)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 4).collect()}
    for i, s in enumerate(streams):
        assert got[i] == pytest.approx(sum(math.log10(chance(tuple(s[max(0, k - 2):k + 1]))) for k in range(1, len(s))))


def test_rare_phrases_count_in_a_large_corpus(spark):
    docs = spark.createDataFrame([(0, "rare words in order"), (1, "rare words in order")], "doc_id long, text string").union(
        spark.range(2, 32).select("id", F.repeat(F.lit("often "), 100_000)))
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") != 1).where("doc_id < 2").collect()}
    assert got[1].score > 0.5 * got[1].base_score


def test_rates_meet_the_targets(spark, documents):
    weights = {"en": 1.0, "de": 1.0, "fr": 1.0, "es": 1.0}
    rates = mixing.document_rates(documents, documents, "lang", weights).join(documents.select("doc_id", "lang"), "doc_id")
    totals = [r.t for r in rates.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()]
    assert max(totals) < 1.1 * min(totals)
    assert rates.where("rate < 0.999999").count() == 0


def test_rare_domains_have_words_of_their_own(spark):
    common = [(i, f"the crew {i} checks pump {i % 7}", "en") for i in range(990)] + [(i, f"{i}", "en") for i in range(990, 1000)]
    rare = [(1000 + 5 * k + i, f"{a} {i} {b}", d) for k, (d, a, b) in enumerate((("de", "die", "pumpe"), ("fr", "la", "pompe"))) for i in range(5)]
    docs = spark.createDataFrame(common + rare, "doc_id long, text string, lang string")
    got = mixing.document_rates(docs, docs, "lang").join(docs, "doc_id")
    assert got.where("domain != lang").count() == 0


def test_mixing_repeats_whole_rows(spark, documents, odd):
    mixed = mixing.mix(documents, documents, "lang", {"en": 1.0, "de": 3.0, "fr": 1.0, "es": 1.0})
    assert mixed.columns == documents.columns
    assert mixed.select("doc_id").distinct().count() == documents.count() < mixed.count()
    same = mixing.mix(odd, odd.withColumn("lang", F.lit(None).cast("string")), "lang")
    assert same.count() == len(ODD)
    assert mixing.mix(odd.limit(0), documents, "lang").count() == 0


def test_scripts_without_spaces_weigh_as_much(spark):
    english = [(i, " ".join(f"word{(i * k) % 40}" for k in range(1, 43)), "en") for i in range(60)]
    chinese = [(100 + i, "".join(chr(0x4E00 + (i * k) % 90) for k in range(1, 100)), "zh") for i in range(60)]
    docs = spark.createDataFrame(english + chinese, "doc_id long, text string, lang string")
    rates = mixing.document_rates(docs, docs, "lang", {"en": 1.0, "zh": 1.0}).join(docs, "doc_id")
    assert rates.where("domain != lang").count() == 0
    assert {round(r.rate, 1) for r in rates.collect()} <= {1.0, 1.1}


def test_fit_matches_a_plain_one(spark):
    shares = [([0.5, 0.5], 10), ([1.0, 0.0], 50), ([0.997, 0.003], 100), ([0.2, 0.8], 5)]
    sized = spark.createDataFrame(shares, "shares array<double>, tokens long")
    pulls = mixing.fit_rates(sized, ["a", "b"], {"a": 1.0, "b": 1.0})
    totals = [sum(t * s[k] * max(0, 1 - sum(x * p for x, p in zip(s, pulls))) for s, t in shares) for k in (0, 1)]
    assert abs(totals[0] - totals[1]) < 0.02 * totals[0]


@pytest.mark.parametrize("size, ranges", [(0, 1), (1, 1), (5000, 1), (3000, 7)])
def test_packed_numbers_come_back(size, ranges):
    starts = [*language_model.range_starts(ranges), 1 << language_model.NUMBER_BITS]
    numbers = np.unique(np.random.default_rng(size).integers(0, 1 << language_model.NUMBER_BITS, size, np.uint64))
    for a, b in zip(starts, starts[1:]):
        some = numbers[(numbers >= np.uint64(a)) & (numbers <= np.uint64(b - 1))]
        assert (language_model.unpack(language_model.pack(some, a), len(some), a) == some).all()


def test_quality_scores_need_little_memory_for_many_texts():
    texts = pa.array([f"Text {k} " + "says the same again. " * 100 for k in range(20_000)])
    model = quality.QualityModel(np.zeros(quality.FEATURES), np.ones(quality.FEATURES), np.ones(quality.FEATURES), 0.0, 0.5)
    tracemalloc.start()
    scores = model.score(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(scores) == 20_000 and peak < 100e6
