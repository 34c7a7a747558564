"""The cleaning job and the field rules on a table with its own column names."""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import functions as F

from talentscope.config import CleaningConfig
from talentscope.operators import reports as R
from talentscope.operators import validation as VA
from talentscope.plans import cleaning as PL
from talentscope.plans import queries as Q

from .compare import bag


def spaced(name: str) -> str:
    return name.replace("_", " ").capitalize()


def renamed(value):
    """A setting with every column name in it spelled with spaces."""
    if isinstance(value, dict):
        return {spaced(c): n for c, n in value.items()}
    return tuple(map(renamed, value)) if isinstance(value, tuple) else spaced(value)


def test_clean_a_table_with_spaced_names(spark, tiny, tmp_path):
    apps, words = Q.applications(spark, tiny), Q.stopwords(spark, tiny)
    plain = CleaningConfig()
    config = CleaningConfig(**{f.name: renamed(getattr(plain, f.name)) for f in fields(plain)
                               if isinstance(getattr(plain, f.name), (str, tuple, dict)) and "marker" not in f.name})
    apps.toDF(*map(spaced, apps.columns)).write.parquet(f"{tmp_path}/named")
    named = spark.read.parquet(f"{tmp_path}/named")
    got = PL.run_cleaning(named, words, f"{tmp_path}/spaced", config).cleaned
    expected = PL.run_cleaning(apps, words, f"{tmp_path}/plain").cleaned
    assert got.columns == [spaced(c) for c in expected.columns]
    assert bag(got.collect()) == bag(expected.collect())
    valid = VA.drop_invalid_rows(named, config.key_column, config.load_columns, config.length_limits,
                                 columns=(config.emails_column, config.size_column, config.year_column))
    assert valid.count() == Q.drop_invalid_rows(spark, tiny).count() < apps.count()


def test_quartiles_of_even_and_odd_counts(spark):
    rows = [("a", 10), ("a", 20), ("a", 20), ("a", 50), ("b", 7), ("b", 9), ("b", 1), ("b", None), ("c", None)]
    apps = spark.createDataFrame(rows, "job_role string, salary long")
    got = {r.role: tuple(r)[1:] for r in R.salary_benchmark_by_role(apps).collect()}
    assert got == {"a": (4, 17.5, 20.0, 27.5), "b": (3, 4.0, 7.0, 8.0), "c": (0, None, None, None)}
    pool = apps.select(F.col("job_role").alias("region"), "salary", F.lit(7).alias("years_experience"))
    found = {r.region: (r.applications, r.mid_level, r.median_salary) for r in R.site_scorecard(pool).collect()}
    assert found == {"a": (4, 4, 20.0), "b": (4, 4, 7.0), "c": (1, 1, None)}
