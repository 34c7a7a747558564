"""Structured Streaming versions of the change merge, the cleaning job, the
running counts and the list of stale applications.

What a job has to remember, such as the ids it has counted, is in a
:class:`~talentscope.streaming.merged.MergedTable`, not in executor memory. So
a change of any delay counts, rows that come twice count once, and a stop at any
point neither loses nor doubles data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import CHANGE_FIELDS, CHANGE_OPS, KEY_COLUMN, LOAD_COLUMNS
from ..functions.labels import label
from ..operators import changes as CH
from ..operators.common import blank, non_blank
from ..plans.cleaning import clean_with_groups
from .merged import LOADED, MergedTable


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    """Read a folder of Parquet files (or one file) as a stream with its
    stored schema. A single file is streamed through its folder with a
    file-name filter, as stream sources watch folders."""
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = static.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("://")[-1]):
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_end(query) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def merge_stream(rows: DataFrame, table: MergedTable, checkpoint: str):
    """Merge every batch of a streaming DataFrame into ``table``."""
    return (rows.writeStream.foreachBatch(table.merge)
            .option("checkpointLocation", checkpoint).start())


def buckets_for(df: DataFrame) -> int:
    """A number of buckets that each hold about one input split of ``df``."""
    return max(16, df.rdd.getNumPartitions())


# ---------------------------------------------------------------- change feed

def start_apply_changes(spark: SparkSession, base: DataFrame, changes: DataFrame,
                        out_root: str, checkpoint: str, key: str = KEY_COLUMN):
    """Keep the table below ``out_root`` equal to the batch merge of all changes
    received so far; :func:`current_table` reads it. ``changes`` is a streaming
    DataFrame; ``base`` the static applications table.

    Each application is kept as it was loaded, beside the latest value of every
    field that changes have set.
    """
    def state(batch: DataFrame) -> DataFrame:
        known_op = batch.withColumn("op_norm", CH.normalized_op("op")).where(F.col("op_norm").isin(list(CHANGE_OPS)))
        return CH.change_state(known_op, key=key)

    table = MergedTable(spark, out_root, key, buckets_for(base))
    no_changes = state(spark.createDataFrame([], changes.schema))
    table.load(base.select(key, F.struct(*base.columns).alias("loaded")).unionByName(no_changes, allowMissingColumns=True))
    return (changes.writeStream.foreachBatch(lambda batch, number: table.merge(state(batch), number))
            .option("checkpointLocation", checkpoint).start())


def current_table(spark: SparkSession, out_root: str, key: str = KEY_COLUMN) -> DataFrame:
    """The current applications, with ``last_changed_at``. Changes of unknown
    applications wait in the table, but don't show."""
    rows = MergedTable(spark, out_root, key).read()
    alive = rows.where(F.col("loaded").isNotNull() & ~F.coalesce("deleted", F.lit(False)))
    loaded = F.col("loaded")
    return alive.select(*[(F.coalesce(F.col(f"__set_{c}")["v"], loaded[c]) if c in CHANGE_FIELDS else loaded[c]).alias(c)
                          for c in rows.schema["loaded"].dataType.names],
                        F.col("__last")["t"].alias("last_changed_at"))


# ------------------------------------------------------------------- cleaning

def start_clean_applications(spark: SparkSession, applications: DataFrame, stopwords,
                             groups: DataFrame, out_root: str, checkpoint: str,
                             key: str = KEY_COLUMN):
    """Clean applications as they arrive, each id once, with industry groups
    in place of a learnt vocabulary. Cleaned rows of each batch land in their
    own folder of ``<out_root>/cleaned``."""
    seen = MergedTable(spark, f"{out_root}/seen", key)
    seen.start(applications.select(key).schema)

    def clean_batch(batch: DataFrame, number: int) -> None:
        rows = non_blank(batch, LOAD_COLUMNS).dropDuplicates([key]).persist()

        def clean(new_ids: DataFrame) -> None:
            (clean_with_groups(rows.join(new_ids, key, "left_semi"), stopwords, groups)
             .write.mode("overwrite").parquet(f"{out_root}/cleaned/batch={number}"))

        try:
            seen.merge(rows.select(key), number, unseen=clean)
        finally:
            rows.unpersist()

    return (applications.writeStream.foreachBatch(clean_batch)
            .option("checkpointLocation", checkpoint).start())


def cleaned_table(spark: SparkSession, out_root: str, key: str = KEY_COLUMN) -> DataFrame | None:
    """All cleaned rows of finished batches; None before the first."""
    batches = MergedTable(spark, f"{out_root}/seen", key).batches()
    paths = [f"{out_root}/cleaned/batch={b}" for b in batches if b != LOADED]
    return spark.read.parquet(*paths) if paths else None


# ------------------------------------------------------------- running counts

REGION_COUNTS = ("region",)
DAILY_CHANGES = ("day", "op")


def start_region_counts(spark: SparkSession, applications: DataFrame, out_root: str,
                        checkpoint: str, key: str = KEY_COLUMN, region: str = "region"):
    """Running applications per region label, each id counted once."""
    rows = non_blank(applications, LOAD_COLUMNS).select(key, label(region).alias("region"))
    table = MergedTable(spark, out_root, key, count_by=REGION_COUNTS)
    table.start(rows.schema)
    return merge_stream(rows, table, checkpoint)


def region_counts(spark: SparkSession, out_root: str, key: str = KEY_COLUMN) -> DataFrame:
    return MergedTable(spark, out_root, key, count_by=REGION_COUNTS).counts("applications")


def utc_date(c) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))


def start_daily_changes(spark: SparkSession, changes: DataFrame, out_root: str, checkpoint: str):
    """Valid changes per (UTC day of change, op), however late they arrive. A
    change delivered twice counts once."""
    rows = (changes.select("change_id", utc_date("changed_at").alias("day"), CH.normalized_op("op").alias("op"))
            .where(F.col("op").isin(list(CHANGE_OPS))))
    table = MergedTable(spark, out_root, "change_id", count_by=DAILY_CHANGES)
    table.start(rows.schema)
    return merge_stream(rows, table, checkpoint)


def daily_changes(spark: SparkSession, out_root: str) -> DataFrame:
    return MergedTable(spark, out_root, "change_id", count_by=DAILY_CHANGES).counts("changes")


# --------------------------------------------------------- stale applications

def start_stale_applications(spark: SparkSession, applications: DataFrame, changes: DataFrame,
                             out_root: str, checkpoint: str, key: str = KEY_COLUMN):
    """Remember when each application was last touched, from the static
    ``applications`` and a stream of ``changes``."""
    op = CH.normalized_op("op")
    valid = F.coalesce(op.isin(list(CHANGE_OPS)), F.lit(False))
    rows = changes.select(key, F.when(valid, F.col("changed_at")).alias("quiet_since"),
                          (valid & (op == "delete")).alias("deleted"), F.col("received_at").alias("heard_at"))
    table = MergedTable(spark, out_root, key, buckets_for(applications))
    table.load(applications.select(key, (~blank(applications)).alias("present"), F.col("loaded_at").alias("quiet_since"),
                                   F.lit(False).alias("deleted"), F.col("loaded_at").alias("heard_at")))
    return merge_stream(rows, table, checkpoint)


def stale_applications(spark: SparkSession, out_root: str, days: int = 90, key: str = KEY_COLUMN) -> DataFrame:
    """Applications that nobody has changed for ``days`` days of 24 hours, up
    to the last moment that the stream has heard of: ``key, quiet_since,
    quiet_days``. Withdrawn and blank applications are left out.

    The list is drawn up when read. So applications get on it by the passing of
    time alone, in buckets that no change has touched.
    """
    rows = MergedTable(spark, out_root, key).read()
    end = rows.agg(F.max(F.unix_micros("heard_at"))).first()[0]
    quiet_days = F.floor((F.lit(end).cast("long") - F.unix_micros("quiet_since")) / 86_400_000_000).cast("int")
    return (rows.where("present AND NOT deleted").select(key, "quiet_since", quiet_days.alias("quiet_days"))
            .where(F.col("quiet_days") >= days))
