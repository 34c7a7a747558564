"""Tables that a stream keeps up to date, a few buckets at a time.

Rows are kept by key and every other column by its largest value. Such a merge
gives the same table for any order of arrival, and for rows that come twice.

Keys are spread over a fixed number of buckets. A batch reads and rewrites only
the buckets that its keys fall into, in a folder named by the batch, and records
them in a commit table at the end. Readers take the newest committed version of
each bucket. A batch that was interrupted is repeated by Spark with the same
number, merges into the same older versions and replaces what it had left.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOADED = -1  # the batch number of rows that were there before the stream


class MergedTable:
    """One row per ``key`` below ``root``. ``buckets`` counts when the table is
    created; later users get the number it was created with. With ``count_by``,
    the number of rows per value of these columns is kept for each bucket, so
    that reading the totals doesn't read the rows."""

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 64, count_by: tuple[str, ...] = ()):
        self.spark, self.root, self.key, self.count_by = spark, root.rstrip("/"), key, count_by
        commits = self.commits()
        created = None if commits is None else commits.agg(F.max("buckets")).first()[0]
        self.buckets = created or buckets

    def commits(self) -> DataFrame | None:
        """``batch, bucket, buckets``: what each finished batch rewrote."""
        try:
            return self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # any other error must not look like a new table
                raise
            return None

    def batches(self) -> list[int]:
        """Numbers of all finished batches."""
        commits = self.commits()
        return [] if commits is None else sorted(r.batch for r in commits.select("batch").distinct().collect())

    def versions(self, before: int | None = None) -> dict[int, int]:
        """The newest batch that wrote each bucket; at most one entry per bucket."""
        commits = self.commits()
        if commits is None:
            return {}
        if before is not None:
            commits = commits.where(F.col("batch") < before)
        newest = commits.where("bucket IS NOT NULL").groupBy("bucket").agg(F.max("batch").alias("batch"))
        return {r.bucket: r.batch for r in newest.collect()}

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _largest(self, rows: DataFrame) -> DataFrame:
        values = [F.max(c).alias(c) for c in rows.columns if c not in ("bucket", self.key)]
        grouped = rows.groupBy("bucket", self.key)
        return grouped.agg(*values) if values else rows.select("bucket", self.key).distinct()

    def _write(self, rows: DataFrame, batch: int) -> None:
        path = f"{self.root}/rows/batch={batch}"
        rows.write.mode("overwrite").partitionBy("bucket").parquet(path)
        if self.count_by:
            (self.spark.read.schema(rows.schema).parquet(path).groupBy("bucket", *self.count_by).agg(F.count("*").alias("n"))
             .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/counts/batch={batch}"))

    def _commit(self, batch: int, buckets: list[int]) -> None:
        done = [(int(batch), b, self.buckets) for b in buckets or [None]]
        (self.spark.createDataFrame(done, "batch long, bucket int, buckets int").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))

    def load(self, rows: DataFrame) -> None:
        """Start the table with ``rows``. Does nothing once it has started."""
        if self.batches():
            return
        rows = rows.withColumn("bucket", self._bucket())
        rows.limit(0).write.mode("overwrite").parquet(f"{self.root}/empty")
        buckets = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if buckets:
            self._write(self._largest(rows.repartition("bucket")), LOADED)
        self._commit(LOADED, buckets)

    def start(self, schema) -> None:
        """Start an empty table with the columns of ``schema``."""
        self.load(self.spark.createDataFrame([], schema))

    def _stored(self, part: str, versions: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/{part}/batch={batch}/bucket={bucket}" for bucket, batch in versions.items()]
        return self.spark.read.option("basePath", f"{self.root}/{part}").parquet(*paths).drop("batch") if paths else None

    def _empty(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/empty")

    def read(self, buckets: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its buckets, as it is or was before a batch."""
        versions = self.versions(before)
        if buckets is not None:
            versions = {b: versions[b] for b in buckets if b in versions}
        rows = self._stored("rows", versions)
        return self._empty() if rows is None else rows

    def counts(self, name: str) -> DataFrame:
        """Rows per value of ``count_by``, in a column called ``name``."""
        counts = self._stored("counts", self.versions())
        if counts is None:
            return self._empty().groupBy(*self.count_by).agg(F.count("*").alias(name))
        return counts.groupBy(*self.count_by).agg(F.sum("n").alias(name))

    def merge(self, rows: DataFrame, batch: int, unseen=None) -> None:
        """Merge a batch, which may lack some of the columns. ``unseen`` is called with the batch's keys that the
        table did not hold before, ahead of the commit."""
        # One row per key and task leaves each task, so a key with very many rows does no harm.
        new = self._largest(rows.withColumn("bucket", self._bucket())).persist()
        try:
            touched = [r.bucket for r in new.select("bucket").distinct().collect()]
            old = self.read(touched, before=batch)
            if unseen is not None:
                unseen(new.join(old, self.key, "left_anti").select(self.key))
            if touched:
                self._write(self._largest(new.unionByName(old, allowMissingColumns=True).repartition("bucket")), batch)
            self._commit(batch, touched)
        finally:
            new.unpersist()
