"""Ready-to-run streaming jobs over a folder of source tables.

Each job reads its table as a stream, processes everything available, stops,
and returns the table its sink maintains. Checkpoints and outputs live below
the session's shared work folder, keyed by the source folder, so running a
job again resumes from its checkpoint instead of starting over.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..operators.text import stopword_list
from ..session import work_path
from ..sources.tables import read_table, table_path
from . import jobs as J


# Version of the state and sink layout; a new layout starts new checkpoints
# instead of resuming state written in an older one.
STATE_LAYOUT = "v2"


def _root(spark: SparkSession, job: str, folder: str) -> str:
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return work_path(spark, "streams", STATE_LAYOUT, job, tag)


def stream_apply_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed applied as a stream; returns the current applications
    table its sink keeps up to date (equal to the batch merge)."""
    root = _root(spark, "apply_changes", folder)
    changes = J.parquet_stream(spark, table_path(folder, "application_changes"))
    J.run_to_end(J.start_apply_changes(spark, read_table(spark, folder, "applications"),
                                       changes, f"{root}/out", f"{root}/checkpoint"))
    return J.current_table(spark, f"{root}/out")


def stream_clean_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications cleaned as they load, each id once, with predefined
    industry groups; returns every committed cleaned row."""
    root = _root(spark, "clean_applications", folder)
    apps = J.parquet_stream(spark, table_path(folder, "applications"))
    words = stopword_list(read_table(spark, folder, "stop_words"))
    groups = read_table(spark, folder, "industry_groups")
    J.run_to_end(J.start_clean_applications(spark, apps, words, groups, f"{root}/out",
                                            f"{root}/checkpoint"))
    return J.cleaned_table(spark, f"{root}/out")


def stream_region_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running applications per region label as applications load, each id
    counted once; returns the latest counts."""
    root = _root(spark, "region_counts", folder)
    apps = J.parquet_stream(spark, table_path(folder, "applications"))
    J.run_to_end(J.start_region_counts(spark, apps, f"{root}/out", f"{root}/checkpoint"))
    return J.region_counts(spark, f"{root}/out")


def stream_daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid changes per UTC day of change and operation, late arrivals of any
    delay included; returns the latest counts."""
    root = _root(spark, "daily_changes", folder)
    changes = J.parquet_stream(spark, table_path(folder, "application_changes"))
    J.run_to_end(J.start_daily_changes(spark, changes, f"{root}/out", f"{root}/checkpoint"))
    return J.daily_changes(spark, f"{root}/out")


def stream_stale_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications without a change for 90 days at the end of the change feed,
    to ask those applicants whether they are still available."""
    root = _root(spark, "stale_applications", folder)
    changes = J.parquet_stream(spark, table_path(folder, "application_changes"))
    J.run_to_end(J.start_stale_applications(spark, read_table(spark, folder, "applications"), changes,
                                            f"{root}/out", f"{root}/checkpoint"))
    return J.stale_applications(spark, f"{root}/out")
