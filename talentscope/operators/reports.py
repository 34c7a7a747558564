"""The report tables behind the office-location decision.

Every report counts applications: distinct application ids of non-blank rows.
``applicant_profile`` de-duplicates once, carrying only the cleaned labels
and measures the reports need; each report is then a small aggregate with
map-side partial aggregation, so a region holding a third of all rows costs
one partial row per task, not a hot reducer. Where ranks or shares read an
aggregate more than once, it is materialised first, so the source is
scanned once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (EXPERIENCE_BAND_WIDTH, LOAD_COLUMNS, MID_LEVEL_YEARS,
                      SALARY_BAND_ORIGIN, SALARY_BAND_WIDTH)
from ..functions.labels import band_start, in_range, label
from ..functions.text import UNICODE_WHITESPACE_RUN
from ..functions.validation import email_address, valid_size_range
from ..session import cut_lineage
from .common import distinct_applications, q
from .ranking import rank_by_count, share_of_total, top_k, top_k_per_group

LABEL_COLUMNS = ("region", "job_role", "sub_role", "gender", "locality")


def applicant_profile(df: DataFrame, labels=LABEL_COLUMNS,
                      measures=("years_experience", "salary"), extra=(),
                      key: str = "application_id", keep=LOAD_COLUMNS) -> DataFrame:
    """One row per application: ``key``, cleaned ``labels`` (NULL becomes
    'Unknown', then letters-only title case), ``measures`` and ``extra``
    columns unchanged."""
    present = set(df.columns)
    labels = [c for c in labels if c in present]
    apps = distinct_applications(df, [*labels, *measures, *extra], key, keep)
    return apps.select(q(key), *[label(q(c)).alias(c) for c in labels],
                       *[q(c) for c in (*measures, *extra)])


def _count_by(apps: DataFrame, *keys, **aggs) -> DataFrame:
    return apps.groupBy(*keys).agg(F.count(F.lit(1)).alias("applications"),
                                   *[e.alias(n) for n, e in aggs.items()])


def _once(counts: DataFrame) -> DataFrame:
    """Materialise a per-label aggregate before ranks and shares read it.

    Ranks and shares read the aggregate two or three times; without this each
    read would scan and de-duplicate the source again. The aggregate has one
    row per label, so the checkpoint is small.
    """
    return cut_lineage(counts)


def region_share(apps: DataFrame, column: str = "region") -> DataFrame:
    """``region, applications, share, rank`` (equal counts share a rank)."""
    counts = _once(_count_by(apps, F.col(column).alias("region")))
    return rank_by_count(share_of_total(counts, "applications"), "applications").select(
        "region", "applications", "share", "rank")


def top_roles(apps: DataFrame, column: str = "job_role", k: int = 3) -> DataFrame:
    """The ``k`` role labels with most applications; ties by role."""
    counts = _count_by(apps, F.col(column).alias("role"))
    return top_k(counts, [F.desc("applications"), F.asc("role")], k).select(
        "role", "applications", "rank")


def top_sub_roles(apps: DataFrame, role: str = "job_role", sub_role: str = "sub_role",
                  k: int = 3) -> DataFrame:
    """The ``k`` most common (role, specific role) pairs; ties by sub_role, role."""
    counts = _count_by(apps, F.col(sub_role).alias("sub_role"), F.col(role).alias("role"))
    return top_k(counts, [F.desc("applications"), F.asc("sub_role"), F.asc("role")], k).select(
        "sub_role", "role", "applications", "rank")


def experience_bands(apps: DataFrame, column: str = "years_experience",
                     width: int = EXPERIENCE_BAND_WIDTH) -> DataFrame:
    """Applications per ``[start, start + width)`` band with observed min and
    max; NULL years form a NULL band."""
    start = band_start(q(column), width).cast("int")
    counts = _once(_count_by(apps, start.alias("band_start"),
                             min_years=F.min(q(column)), max_years=F.max(q(column))))
    out = counts.withColumn("band_end", (F.col("band_start") + width).cast("int"))
    return rank_by_count(out, "applications").select(
        "band_start", "band_end", "applications", "min_years", "max_years", "rank")


def salary_bands(apps: DataFrame, column: str = "salary", width: int = SALARY_BAND_WIDTH,
                 origin: int = SALARY_BAND_ORIGIN) -> DataFrame:
    """Applications per salary band ``[start, start + width)`` anchored at
    ``origin``; NULL salaries form a NULL band."""
    counts = _once(_count_by(apps, band_start(q(column), width, origin).alias("band_start")))
    out = counts.withColumn("band_end", F.col("band_start") + F.lit(width).cast("long"))
    return rank_by_count(out, "applications").select(
        "band_start", "band_end", "applications", "rank")


def gender_split(apps: DataFrame, column: str = "gender") -> DataFrame:
    """``gender, applications, share, percent`` (percent rounded half up)."""
    counts = _once(_count_by(apps, F.col(column).alias("gender")))
    total = counts.select(F.sum("applications")).scalar()
    # From the integers: a rounded share can put an exact half below the half.
    percent = F.floor((F.col("applications") * 200 + total) / (2 * total)).cast("int")
    return share_of_total(counts, "applications").select("gender", "applications", "share", percent.alias("percent"))


def site_scorecard(apps: DataFrame, region: str = "region", experience: str = "years_experience",
                   salary: str = "salary", mid_level=MID_LEVEL_YEARS) -> DataFrame:
    """Per region: pool size, share, mid-level count, exact median salary, rank.

    Applications are first counted per region and salary, in parallel even if
    one region holds most of them; the exact median then reads those counts.
    """
    by_salary = _count_by(apps, F.col(region).alias("region"), q(salary).cast("double").alias("salary"),
                          mid_level=F.count_if(in_range(q(experience), *mid_level)))
    counts = _once(by_salary.groupBy("region").agg(
        F.percentile("salary", F.lit(0.5), F.col("applications")).alias("median_salary"),
        F.sum("applications").alias("applications"), F.sum("mid_level").alias("mid_level")))
    out = rank_by_count(share_of_total(counts, "applications"), "applications")
    return out.select("region", "applications", "share", "mid_level", "median_salary", "rank")


def role_density_by_region(apps: DataFrame, region: str = "region",
                           role: str = "job_role") -> DataFrame:
    """Counts per (region, role), per region (role NULL, level 1) and overall
    (both NULL, level 2), from one rollup aggregate."""
    out = (apps.rollup(F.col(region).alias("region"), F.col(role).alias("role"))
           .agg(F.count(F.lit(1)).alias("applications"), F.grouping_id().alias("__gid")))
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    return out.select("region", "role", level.cast("int").alias("level"), "applications")


def salary_quartiles(apps: DataFrame, by: str, salary: str = "salary",
                     name: str | None = None) -> DataFrame:
    """Exact interpolated quartiles of non-NULL salaries per ``by`` group:
    the q-quantile sits at position q(n-1) between the sorted values."""
    name = name or by
    by_salary = _count_by(apps, F.col(by).alias(name), q(salary).cast("double").alias("salary"))
    pct = F.percentile("salary", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("applications"))
    salaried = F.when(F.col("salary").isNotNull(), F.col("applications")).otherwise(0)
    out = by_salary.groupBy(name).agg(F.sum(salaried).alias("salaried"), pct.alias("__p"))
    return out.select(name, "salaried", *[F.get("__p", i).alias(f"p{p}")
                                          for i, p in enumerate((25, 50, 75))])


def salary_benchmark_by_role(apps: DataFrame, role: str = "job_role",
                             salary: str = "salary") -> DataFrame:
    return salary_quartiles(apps, role, salary, "role")


def locality_shortlist(apps: DataFrame, region: str = "region", locality: str = "locality",
                       experience: str = "years_experience", k: int = 3,
                       mid_level=MID_LEVEL_YEARS) -> DataFrame:
    """Per region the ``k`` localities with most applications, with their
    mid-level counts; ties by locality."""
    counts = _count_by(apps, F.col(region).alias("region"), F.col(locality).alias("locality"),
                       mid_level=F.count_if(in_range(q(experience), *mid_level)))
    top = top_k_per_group(counts, ["region"], [F.desc("applications"), F.asc("locality")], k,
                          salt_by="locality")
    return top.select("region", "locality", "applications", "mid_level", "rank")


def company_size_distribution(apps: DataFrame, column: str = "company_size") -> DataFrame:
    """Applications per validated company size ('Unknown' when invalid)."""
    counts = _once(_count_by(apps, valid_size_range(q(column)).alias("company_size")))
    return share_of_total(counts, "applications").select("company_size", "applications", "share")


def category_counts(apps: DataFrame, column: str = "category") -> DataFrame:
    """Applications per category (NULL for none), with shares."""
    counts = _once(_count_by(apps, F.col(column).alias("category")))
    return share_of_total(counts, "applications").select("category", "applications", "share")


def _item_counts(apps: DataFrame, items: str, name: str, within=()) -> DataFrame:
    exploded = apps.select(*within, F.explode(F.array_distinct(q(items))).alias(name))
    return exploded.groupBy(*within, name).agg(F.count(F.lit(1)).alias("applications"))


def top_items(apps: DataFrame, items: str, name: str, k: int) -> DataFrame:
    """The ``k`` items (an array column, counted once per application) shared
    by most applications; ties by item."""
    counts = _item_counts(apps, items, name)
    return top_k(counts, [F.desc("applications"), F.asc(name)], k).select(
        name, "applications", "rank")


def top_items_per_group(apps: DataFrame, items: str, name: str, group: str, k: int) -> DataFrame:
    counts = _item_counts(apps, items, name, [group])
    top = top_k_per_group(counts, [group], [F.desc("applications"), F.asc(name)], k, salt_by=name)
    return top.select(group, name, "applications", "rank")


def skill_list(c) -> F.Column:
    """Skills split at ',', ';' and '/', trimmed, lower-cased, no empties."""
    pieces = F.split(q(c) if isinstance(c, str) else c, "[,;/]")
    trimmed = F.transform(pieces, lambda p: F.lower(F.regexp_replace(
        p, f"^{UNICODE_WHITESPACE_RUN}|{UNICODE_WHITESPACE_RUN}$", "")))
    return F.array_distinct(F.array_remove(trimmed, ""))


def top_skills(apps: DataFrame, column: str = "skills", k: int = 20) -> DataFrame:
    with_skills = apps.select(skill_list(column).alias("__skills"))
    return top_items(with_skills, "__skills", "skill", k)


def distinct_people_by_region(apps: DataFrame, region: str = "region", emails: str = "emails",
                              relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct valid addresses per region (HyperLogLog++)."""
    return apps.groupBy(F.col(region).alias("region")).agg(
        F.approx_count_distinct(email_address(q(emails)), relative_error).alias("people"))


def approx_salary_quartiles(apps: DataFrame, by: str = "region", salary: str = "salary",
                            accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; each is one of the group's
    values, with rank error about 1/``accuracy``."""
    pct = F.percentile_approx(q(salary), [0.25, 0.5, 0.75], accuracy)
    out = apps.groupBy(F.col(by).alias(by)).agg(F.count(q(salary)).alias("salaried"),
                                                pct.alias("__p"))
    return out.select(by, "salaried", *[F.get("__p", i).cast("long").alias(f"p{p}")
                                        for i, p in enumerate((25, 50, 75))])
