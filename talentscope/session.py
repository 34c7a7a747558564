"""Where jobs keep what they write, and how they cut lineage.

Jobs write their outputs, checkpoints and stream state below one shared
folder: the one the cluster names in ``spark.checkpoint.dir``. Only when a
session has no such setting is a folder below the warehouse, which executors
share too, registered as the checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("talentscope")

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's outputs and checkpoints."""
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # Spark Connect: only the configuration is reachable
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/talentscope-work"
        spark.conf.set(_CHECKPOINT_KEY, root)
        log.info("no %s set; using %s", _CHECKPOINT_KEY, root)
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return "/".join([work_root(spark), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Reliable checkpoints survive the loss of the executors that computed
    them, unlike local checkpoints.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (replacing it) and read it back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    if partition_by:
        back = back.select(*df.columns)
    return back
