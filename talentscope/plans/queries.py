"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding the Parquet tables
(``applications``, ``application_changes``, ``industry_labels``,
``industry_groups``, ``stop_words``, ``self_descriptions``) and returns a DataFrame. Jobs that must
leave a table behind write it below the session's shared work folder and
return the written table read back.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import KEYWORDS_PER_TEXT, NORMALIZED_COLUMNS
from ..functions import text as T
from ..functions.labels import band_start, label
from ..functions.validation import email_address
from ..operators import anonymity as AN
from ..operators import bundles as BU
from ..operators import changes as CH
from ..operators import cleaning as CL
from ..operators import frontier as FR
from ..operators import profiling as PR
from ..operators import reports as R
from ..operators import text as TX
from ..operators import models as M
from ..operators import movements as MV
from ..operators import people as PE
from ..operators import retention as RE
from ..operators import search as SE
from ..operators import sketches as SK
from ..operators import spellings as SP
from ..operators import themes as TH
from ..operators import validation as VA
from ..operators.classification import categorize, match_vocabulary as match_vocab
from ..operators.common import applications_with, distinct_applications, non_blank, q
from ..operators.labels import label_agreement as agree_labels, reviewer_scores
from ..operators.ranking import rank_by_count, top_k
from ..session import cut_lineage, work_path, write_and_read
from ..sources import export as EX
from ..sources import tables as TB
from . import cleaning as PL

log = logging.getLogger("talentscope")

KEY = "application_id"


# ---------------------------------------------------------------- inputs


def _output(spark: SparkSession, folder: str, *parts: str) -> str:
    """A new path for a job's result, so that tables returned before, from this
    or another source folder, stay readable."""
    source = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return work_path(spark, *parts, f"{source}-{uuid4().hex[:12]}")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """The applications table as stored."""
    return TB.read_table(spark, folder, "applications")


def changes_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The application change feed as stored."""
    return TB.read_table(spark, folder, "application_changes")


def industry_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Predefined industry groups: keyword, category, priority."""
    return TB.read_table(spark, folder, "industry_groups")


def stopwords(spark: SparkSession, folder: str) -> list[str]:
    """The stop-word list (both origins), size-checked."""
    return TX.stopword_list(TB.read_table(spark, folder, "stop_words"))


def text_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications spread over the cluster's cores for CPU-heavy text work."""
    return TB.spread(applications(spark, folder))


# ------------------------------------------------------- load and export

def load_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The applications table as stored, after checking the 14 required columns; logs row and
    column counts."""
    return TB.load_applications(spark, folder)


def clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job: profile, drop blank rows and unused columns, learn and match the
    industry vocabulary, fill, normalise, validate, tag keywords; the cleaned table is written
    and returned read back."""
    run = PL.run_cleaning(TB.load_applications(spark, folder, report=False, spread_rows=False),
                          stopwords(spark, folder),
                          _output(spark, folder, "clean_applications"))
    return run.cleaned


def cleaned_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table as a lazy plan; only its industry matches are written."""
    words = stopwords(spark, folder)
    _, matches = PL.match_industries(applications(spark, folder), words,
                                     _output(spark, folder, "industry_matches"))
    return PL.clean_applications(text_applications(spark, folder), words, matches=matches)


def export_cleaned_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table written for a reporting tool (replacing an earlier export) and read
    back unchanged."""
    return EX.export_table(cleaned_plan(spark, folder),
                           _output(spark, folder, "exports", "cleaned_applications"))


def preview_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cleaned applications, untruncated, for a quick look after a run."""
    apps, words = applications(spark, folder), stopwords(spark, folder)
    few = cut_lineage(EX.preview(non_blank(apps), 10, show=False))
    _, matches = PL.match_industries(apps, words, _output(spark, folder, "industry_matches"), wanted=few)
    return PL.clean_applications(few, words, matches=matches)


# ------------------------------------------------------------- profiling

def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the raw table."""
    return PR.table_shape(applications(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column of the raw table, from one pass."""
    return PR.null_counts(applications(spark, folder))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Blank rows and unused columns the first cleaning step removes."""
    return PR.cleaning_audit(applications(spark, folder))


def duplicate_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Application ids loaded more than once, with the number of copies."""
    return (applications(spark, folder).groupBy(KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def repeat_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """People who applied under several application ids, found by their valid e-mail address,
    with their first and last application."""
    # Blank rows have no address, so they drop out without the blank test.
    apps = applications_with(applications(spark, folder), ["emails", "loaded_at"])
    order = F.struct(F.col("loaded_at").alias("t"), F.col(KEY).alias("id"))
    return (apps.select(KEY, email_address("emails").alias("email"), order.alias("__o"))
            .where(F.col("email").isNotNull())
            .groupBy("email").agg(F.count(F.lit(1)).alias("applications"),
                                  F.min("__o")["id"].alias("first_application_id"),
                                  F.max("__o")["id"].alias("last_application_id"))
            .where(F.col("applications") >= 2))


# -------------------------------------------------------------- cleaning

def drop_empty_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that holds a value outside the load columns, unchanged."""
    return CL.drop_empty_rows(applications(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every row without the 25 contact, birth, social, address and secondary-industry columns."""
    return CL.drop_columns(applications(spark, folder))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Every row with NULL text replaced by 'Unknown'."""
    return CL.fill_missing(applications(spark, folder))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every row without the columns that are NULL in all rows."""
    return CL.drop_empty_columns(applications(spark, folder))


def drop_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Only the rows that pass every field rule, unchanged."""
    return VA.drop_invalid_rows(applications(spark, folder))


def quarantine_invalid_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing a field rule with the rules they fail; valid and quarantined rows are
    written and counted."""
    valid, bad = VA.quarantine_split(applications(spark, folder))
    out = _output(spark, folder, "quarantine")
    valid = write_and_read(valid, f"{out}/valid")
    bad = write_and_read(bad, f"{out}/quarantined")
    log.info("valid rows: %d, quarantined rows: %d", valid.count(), bad.count())
    return bad


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """The descriptive text fields reduced to ASCII letters and whitespace, title-cased."""
    return VA.normalize_text(applications(spark, folder)).select(KEY, *NORMALIZED_COLUMNS)


def cap_length(spark: SparkSession, folder: str) -> DataFrame:
    """Names over 34 and job titles over 40 characters replaced by 'Unknown'."""
    return VA.cap_length(applications(spark, folder)).select(KEY, "full_name", "job_title")


def validate_email(spark: SparkSession, folder: str) -> DataFrame:
    """The e-mail cell kept only when it is exactly one address, else 'unknown'."""
    return VA.validate_email(applications(spark, folder)).select(KEY, "email")


def validate_size_range(spark: SparkSession, folder: str) -> DataFrame:
    """Company size kept only when it is a number, a range or an open range."""
    return VA.validate_size_range(applications(spark, folder)).select(KEY, "company_size")


def validate_year(spark: SparkSession, folder: str) -> DataFrame:
    """Founding year kept only when it is exactly four digits."""
    return VA.validate_year(applications(spark, folder)).select(KEY, "company_founded")


# ---------------------------------------------------- industry vocabulary

def letters_only(spark: SparkSession, folder: str) -> DataFrame:
    """Industry text reduced to lower-case ASCII letters and whitespace."""
    return TX.letters_only(applications(spark, folder)).select(KEY, "industry_clean")


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Industry words split at whitespace."""
    df = applications(spark, folder).select(KEY, T.industry_clean("industry").alias("industry_clean"))
    return TX.tokenize(df).select(KEY, "tokens")


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Industry words without stop words, order and repeats kept."""
    df = applications(spark, folder).select(
        KEY, T.split_words(T.industry_clean("industry")).alias("tokens"))
    return TX.remove_stopwords(df, stopwords=stopwords(spark, folder)).select(KEY, "words")


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every industry word across the table."""
    df = TX.industry_words(applications(spark, folder).select("industry"),
                           stopwords=stopwords(spark, folder))
    return TX.word_counts(df)


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt industry vocabulary: words seen at least five times, ranked."""
    return TX.learn_vocabulary(applications(spark, folder), stopwords=stopwords(spark, folder))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt industry vocabulary: words seen at least five times, ranked."""
    return vocabulary(spark, folder)


def match_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's best-ranked vocabulary word found in its industry text."""
    apps = applications(spark, folder)
    return match_vocab(apps.select(KEY, "industry"), vocabulary(spark, folder)).select(
        KEY, "matched_industry")


def categorize_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's predefined industry category, lowest priority winning."""
    apps = applications(spark, folder).select(KEY, "industry")
    return categorize(apps, industry_groups(spark, folder)).select(KEY, "category")


def industry_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per predefined industry category, with shares."""
    raw = applications(spark, folder)
    apps = distinct_applications(raw, ["industry"])
    return R.category_counts(categorize(apps, industry_groups(spark, folder), texts_from=raw))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """One reconciled industry label per labelled application, and whether reviewers agreed."""
    return agree_labels(TB.read_table(spark, folder, "industry_labels"),
                        industry_groups(spark, folder))


# -------------------------------------------------------------- keywords

SUMMARIES = (("job_summary", "job_tokens"), ("summary", "summary_tokens"))
TOPS = (("job_tokens", "job_top"), ("summary_tokens", "summary_top"))


def keyword_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case summary words without punctuation marks or stop words."""
    df = text_applications(spark, folder).select(KEY, "job_summary", "summary")
    return TX.keyword_tokens(df, SUMMARIES, stopwords(spark, folder)).select(
        KEY, "job_tokens", "summary_tokens")


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent words of each summary."""
    df = text_applications(spark, folder).select(KEY, "job_summary", "summary")
    words = stopwords(spark, folder)
    return df.select(KEY, *[T.top_frequent(T.keyword_words(c, words), 3).alias(o)
                            for c, o in (("job_summary", "job_top"), ("summary", "summary_top"))])


def keyword_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each summary's three keywords joined into one text, as stored in the cleaned table."""
    df = text_applications(spark, folder).select(KEY, "job_summary", "summary")
    cols = (("job_summary", "job_sum_key_word"), ("summary", "personal_sum_keyword"))
    return TX.keyword_digest(df, cols, stopwords(spark, folder)).select(
        KEY, "job_sum_key_word", "personal_sum_keyword")


def application_keywords(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """Per application: the union of its two summaries' top keywords.

    Keywords are computed row by row before the de-duplication shuffle, which
    then moves at most six words per row instead of the summary texts.
    """
    rows = TB.spread(applications(spark, folder))
    words = stopwords(spark, folder)
    kw = F.array_union(T.top_frequent(T.keyword_words("job_summary", words), 3),
                       T.top_frequent(T.keyword_words("summary", words), 3))
    # Blank rows have no summaries, hence no keywords; they need no blank test.
    return (rows.select(KEY, *[q(c) for c in extra], kw.alias("keywords"))
            .where(F.size("keywords") > 0).distinct())


def keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keywords shared by most applications across both summaries."""
    return R.top_items(application_keywords(spark, folder), "keywords", "keyword", 10)


def keyword_trends_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The five most shared summary keywords in each region."""
    kw = application_keywords(spark, folder, ["region"]).withColumn("region", label("region"))
    return R.top_items_per_group(kw, "keywords", "keyword", "region", 5)


def top_skills(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty skills named by most applications."""
    # Blank rows have no skills, so they drop out without the blank test.
    return R.top_skills(applications_with(applications(spark, folder), ["skills"]))


# --------------------------------------------------------------- reports

def profile(spark: SparkSession, folder: str, extra=()) -> DataFrame:
    """One row per application with the cleaned report labels and measures."""
    return R.applicant_profile(applications(spark, folder), extra=extra)


def region_share(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per region with share and rank: where the talent pool is."""
    return R.region_share(profile(spark, folder))


def top_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The three most common broad roles."""
    return R.top_roles(profile(spark, folder))


def top_sub_roles(spark: SparkSession, folder: str) -> DataFrame:
    """The three most common specific roles with their broad role."""
    return R.top_sub_roles(profile(spark, folder))


def experience_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per five-year experience band, ranked."""
    return R.experience_bands(profile(spark, folder))


def salary_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per 15,000 salary band from 10,000, ranked."""
    return R.salary_bands(profile(spark, folder))


def gender_split(spark: SparkSession, folder: str) -> DataFrame:
    """Applications and percentage per gender value."""
    return R.gender_split(profile(spark, folder))


def site_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per region: pool size, share, mid-level applicants and median salary, ranked."""
    return R.site_scorecard(profile(spark, folder))


def role_density_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per region and role with region subtotals and a grand total."""
    return R.role_density_by_region(profile(spark, folder))


def salary_benchmark_by_role(spark: SparkSession, folder: str) -> DataFrame:
    """Salary quartiles per broad role."""
    return R.salary_benchmark_by_role(profile(spark, folder))


def locality_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the three localities with most applications and their mid-level counts."""
    return R.locality_shortlist(profile(spark, folder))


def company_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Applications per validated company size, with shares."""
    return R.company_size_distribution(profile(spark, folder, extra=["company_size"]))


def approx_distinct_applicants_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people (valid addresses) per region. Loaded copies
    repeat an application's address, which a distinct-count sketch ignores, so
    no de-duplication shuffle is needed: one partial aggregate per task."""
    rows = non_blank(applications(spark, folder)).select(label("region").alias("region"), "emails")
    return R.distinct_people_by_region(rows)


def approx_salary_quantiles_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Salary quartiles per region from a quantile sketch."""
    return R.approx_salary_quartiles(profile(spark, folder))


SECTIONS = ("region", "role", "sub_role", "experience", "salary", "gender")


def selection_report(apps: DataFrame) -> DataFrame:
    """All report sections in one long table from a single grouping-sets
    aggregate: ``section, label, applications, share, rank``. The source is
    scanned once; ranks and shares come from the materialised aggregate."""
    labelled = apps.select(
        F.col("region"), F.col("job_role").alias("role"),
        F.concat_ws(" / ", "job_role", "sub_role").alias("sub_role"),
        band_start("years_experience", 5).cast("string").alias("experience"),
        band_start("salary", 15000, 10000).cast("string").alias("salary"),
        F.col("gender"))
    grouped = labelled.groupingSets([[c] for c in SECTIONS], *SECTIONS).agg(
        F.count(F.lit(1)).alias("applications"), F.grouping_id().alias("__gid"))
    n = len(SECTIONS)
    section = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, name in enumerate(SECTIONS):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        section = F.when(F.col("__gid") == gid, F.lit(name)).otherwise(section)
        value = F.when(F.col("__gid") == gid, F.col(name)).otherwise(value)
    rows = cut_lineage(grouped.select(section.alias("section"), value.alias("label"),
                                      "applications"))
    # Every section counts every application once, so any section's sum is
    # the total; it is read from the small materialised aggregate.
    total = rows.where(F.col("section") == SECTIONS[0]).select(F.sum("applications")).scalar()
    rows = rows.withColumn("share", F.col("applications") / total)
    return rank_by_count(rows, "applications", within=["section"]).select(
        "section", "label", "applications", "share", "rank")


def site_selection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every report section in one long table, also written per section."""
    report = selection_report(profile(spark, folder))
    return write_and_read(report, _output(spark, folder, "site_selection_report"),
                          partition_by=["section"])


# --------------------------------------------------------- change feed

def apply_application_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The current applications after the change feed: written, with ignored changes written and
    counted."""
    apps, feed = applications(spark, folder), changes_feed(spark, folder)
    out = _output(spark, folder, "current_applications")
    current = write_and_read(CH.apply_changes(apps, feed), out)
    ignored = write_and_read(CH.invalid_changes(feed, apps), _output(spark, folder, "invalid_changes"))
    log.info("ignored changes: %d", ignored.count())
    return current


def current_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The merged table, written first, without ``last_changed_at``."""
    apps, feed = applications(spark, folder), changes_feed(spark, folder)
    current = write_and_read(CH.apply_changes(apps, feed), _output(spark, folder, "current_applications"))
    return current.drop("last_changed_at")


def invalid_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that cannot be applied, with the reasons."""
    return CH.invalid_changes(changes_feed(spark, folder), applications(spark, folder))


def application_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every application with validity intervals, written."""
    hist = CH.application_history(applications(spark, folder), changes_feed(spark, folder))
    return write_and_read(hist, _output(spark, folder, "application_history"))


def scorecard_after_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The site scorecard over the current applications after the change feed."""
    current = current_applications(spark, folder)
    return R.site_scorecard(R.applicant_profile(current))


def clean_current_applications(spark: SparkSession, folder: str) -> DataFrame:
    """The whole cleaning job over the current applications after the change feed."""
    current = current_applications(spark, folder)
    run = PL.run_cleaning(current, stopwords(spark, folder),
                          _output(spark, folder, "clean_current_applications"), show_preview=False)
    return run.cleaned


# ------------------------------------------------- sketches and similarity

def approx_keyword_trends(spark: SparkSession, folder: str, capacity: int = 1000) -> DataFrame:
    """Top 10 shared keywords from bounded per-task heavy-hitter summaries."""
    items = application_keywords(spark, folder).select(F.explode("keywords").alias("keyword"))
    est = SK.heavy_hitters(items, "keyword", capacity).select(
        F.col("item").alias("keyword"), F.col("estimate").alias("applications"))
    return top_k(est, [F.desc("applications"), F.asc("keyword")], 10).select(
        "keyword", "applications", "rank")


def summary_words(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword tokens of each row's personal summary, copies of an application included."""
    # Blank rows have no summary (no words), so they need no blank test.
    apps = TB.spread(applications(spark, folder).select(KEY, "summary"))
    return apps.select(KEY, T.keyword_words("summary", stopwords(spark, folder)).alias("tokens"))


def near_duplicate_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of applications whose personal summaries are nearly the same (Jaccard at least
    0.8)."""
    pairs = SK.near_duplicate_sets(summary_words(spark, folder), KEY, "tokens")
    return pairs.select(F.col("key_a").alias("application_id_a"),
                        F.col("key_b").alias("application_id_b"), "similarity")


# ------------------------------------------------------------------ models

def industry_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on agreed-or-not labels outside the held-out slice, save the
    model, report held-out agreement, and label every application."""
    groups = industry_groups(spark, folder)
    apps = distinct_applications(applications(spark, folder), ["industry"])
    feats = cut_lineage(M.industry_features(categorize(apps, groups, output="rule_category")))
    labels = agree_labels(TB.read_table(spark, folder, "industry_labels"), groups)
    train = feats.join(labels.where(~M.held_out(KEY)), KEY)
    model = M.train_industry_classifier(train)
    model.write().overwrite().save(_output(spark, folder, "models", "industry_classifier"))
    scored = model.transform(feats).select(KEY, "predicted_category")
    check = (scored.join(labels.where(M.held_out(KEY) & F.col("agreed")), KEY)
             .agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")))
             .first()[0])
    log.info("industry classifier held-out agreement: %s", check)
    return scored


SALARY_RANGE = (10000, 500000)
YEARS_RANGE = (0, 60)


def salary_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the non-held-out slice, save the model, report held-out R^2,
    and estimate pay for every application."""
    apps = cut_lineage(profile(spark, folder))
    usable = (F.col("salary").between(*SALARY_RANGE)
              & F.col("years_experience").between(*YEARS_RANGE))
    train = apps.where(~M.held_out(KEY) & usable)
    fill = train.agg(F.avg("years_experience")).first()[0] or 0.0
    model = M.train_salary_model(M.salary_features(train, fill_years=fill))
    model.write().overwrite().save(_output(spark, folder, "models", "salary_model"))
    scored = model.transform(M.salary_features(apps, fill_years=fill))
    score = M.r2(scored.where(M.held_out(KEY) & usable), "salary", "predicted_salary")
    log.info("salary model held-out R^2: %.4f", score)
    return scored.select(KEY, "predicted_salary")


def summary_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring themes of the applicants' self-descriptions: ten words each that keep company,
    and how many applications hold at least three of them. Each application's themes are written."""
    rows = TB.spread(TB.read_table(spark, folder, "self_descriptions")).distinct()
    texts = cut_lineage(rows.select(
        KEY, F.array_distinct(T.keyword_words("description", stopwords(spark, folder))).alias("words"))
        .where(F.size("words") > 0))
    themes, terms = TH.learn_themes(texts, "words")
    texts.select(KEY, TH.themes_of("words", terms).alias("themes")).write.parquet(
        _output(spark, folder, "application_themes"))
    return themes


# ------------------------------------------------------ feed and label quality

def change_arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late changes arrive, per operation: count, delay quartiles and
    maximum in seconds (``received_at - changed_at``), and how many arrived
    more than a day late. Shows when a day's figures are final."""
    return CH.arrival_delays(changes_feed(spark, folder))


def reviewer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer: distinct labels given, how many match the reconciled
    category of their application, and that share; finds reviewers whose
    labels need a second look."""
    labels = TB.read_table(spark, folder, "industry_labels")
    return reviewer_scores(labels, industry_groups(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Applications whose personal summaries are near duplicates, gathered
    into connected groups (a chain of near-duplicate pairs is one group):
    ``application_id, group_id`` (smallest id of the group), ``group_size``.
    Lets re-submissions be reviewed as groups rather than pairs."""
    return SK.near_duplicate_groups(summary_words(spark, folder), KEY, "tokens")


# ------------------------------------------------------- people and their texts

def resolve_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Every application with the first application of the same person, so that the pool can be
    counted in people."""
    return PE.resolve_applicants(applications(spark, folder))


def regional_pool_movements(spark: SparkSession, folder: str) -> DataFrame:
    """How each region's talent pool grows or shrinks month by month, through new applications,
    moves between regions and withdrawals."""
    return MV.regional_pool_movements(applications(spark, folder), changes_feed(spark, folder))


def profile_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, failed field rules and cleaning audit of the current applications, with how many of
    the faults the change feed brought in."""
    return PR.profile_changed_table(current_applications(spark, folder),
                                    CH.base_applications(applications(spark, folder)))


def condense_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The one sentence of each summary that holds most of its keywords, for quick reading."""
    words = stopwords(spark, folder)
    return text_applications(spark, folder).select(
        KEY, T.telling_sentence("job_summary", words, KEYWORDS_PER_TEXT).alias("job_sentence"),
        T.telling_sentence("summary", words, KEYWORDS_PER_TEXT).alias("summary_sentence"))


# ------------------------------------------------------- search and site choice

JOB_TEXTS = {1: "Experienced labourer for concrete, drainage and scaffold work",
             2: "Maintenance technician for electrical fault finding and repair",
             3: "Machinery operator for production line, packing and quality"}


def search_applicants(spark: SparkSession, folder: str, jobs: dict[int, str] = JOB_TEXTS, k: int = 20) -> DataFrame:
    """The ``k`` applicants whose own words fit each job text best, to see who could fill a post."""
    stop = stopwords(spark, folder)
    texts = distinct_applications(applications(spark, folder), ["job_summary", "summary"])
    words = F.concat(T.keyword_words("job_summary", stop), T.keyword_words("summary", stop))
    asked = spark.createDataFrame(list(jobs.items()), "job int, text string").select(
        "job", F.array_distinct(T.keyword_words("text", stop)).alias("words"))
    return SE.best_matches(TB.spread(texts).select(KEY, words.alias("words")), {r.job: r.words for r in asked.collect()},
                           k, KEY, query="job")


def site_frontier(spark: SparkSession, folder: str) -> DataFrame:
    """Localities that no other beats on pool size, mid-level share and expected salary together:
    the candidates for a new office."""
    sites = FR.locality_profile(profile(spark, folder)).where(
        F.col("median_salary").isNotNull() & (F.col("region") != "Unknown") & (F.col("locality") != "Unknown"))
    return FR.frontier(sites, more=["applications", "mid_level_share"], less=["median_salary"])


def label_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a region or role with its usual one, so that reports can join them."""
    fields = ("region", "job_role", "sub_role")
    labels = profile(spark, folder).select(F.inline(F.array(*(
        F.struct(F.lit(c).alias("field"), F.col(c).alias("label")) for c in fields))))
    return SP.usual_spellings(labels.groupBy("field", "label").agg(F.count("*").alias("applications")))


def skill_bundles(spark: SparkSession, folder: str, least_share: float = 0.01) -> DataFrame:
    """Skills that at least one applicant in a hundred holds together, to plan what work an office can staff."""
    apps = cut_lineage(distinct_applications(applications(spark, folder), ["skills"]).select(
        F.coalesce(R.skill_list("skills"), F.array().cast("array<string>")).alias("skills")))
    return BU.frequent_bundles(apps.where(F.size("skills") > 0), "skills", least_share, apps.count())


def pool_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the share of applicants still available after so many days."""
    pool = R.applicant_profile(applications(spark, folder), labels=["region"], measures=["loaded_at"])
    return RE.pool_retention(pool, applications(spark, folder), changes_feed(spark, folder))


def labels_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each industry label with the application as it stood when the reviewer labelled it, and
    whether its texts have changed since."""
    labels = TB.read_table(spark, folder, "industry_labels").distinct()
    labelled = labels.select(KEY).distinct()
    texts = ("job_title", "summary")
    history = cut_lineage(CH.application_history(
        applications(spark, folder).join(labelled, KEY, "left_semi"),
        changes_feed(spark, folder).join(labelled, KEY, "left_semi"), texts))
    last = history.where("valid_to IS NULL").select(KEY, *(F.col(c).alias(f"last_{c}") for c in texts))
    seen = labels.join(history, KEY).where("labelled_at >= valid_from AND (valid_to IS NULL OR labelled_at < valid_to)").join(last, KEY)
    same = F.col("job_title").eqNullSafe(F.col("last_job_title")) & F.col("summary").eqNullSafe(F.col("last_summary"))
    found = seen.select(*labels.columns, "version", "is_deleted", *texts, (~same).alias("outdated"))
    return labels.join(found, labels.columns, "left").select(
        KEY, "category", "labelled_by", "labelled_at", "version", "is_deleted", *texts, "outdated")


def release_anonymous_applicants(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """The talent pool in as much detail as leaves nobody in a group of fewer than ``least`` people;
    written for the dashboard."""
    raw = applications(spark, folder)
    people = PE.resolve_applicants(raw).select(KEY, "applicant_id")
    apps = R.applicant_profile(raw).join(people, KEY).select(
        "region", F.col("job_role").alias("role"), band_start("years_experience", 5).cast("int").alias("experience_band"),
        band_start("salary", 15000, 10000).alias("salary_band"), "gender", "applicant_id")
    released = AN.release_groups(apps, ["region", "role", "experience_band", "salary_band", "gender"], "applicant_id", least)
    return write_and_read(released, _output(spark, folder, "anonymous_applicants"))
