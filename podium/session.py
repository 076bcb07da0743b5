"""Where jobs keep the tables they write.

Jobs write under the shared folder the session names in ``spark.checkpoint.dir``
(the one a cluster shares between executors); they never fall back to a
machine-local temporary folder. Each run writes into a fresh folder of its own,
so published tables are immutable snapshots and a rerun never rewrites a path it
did not create.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class WorkspaceNotConfigured(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/podium/{job}/run-{uuid.uuid4().hex}"


def materialize(df, job: str = "materialized", sort_by=(), partition_by=()):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    This cuts lineage the way a reliable checkpoint does, but the plan runs
    only once (a checkpoint of an unpersisted plan computes it twice) and later
    readers get Parquet's column pruning and filter pushdown.

    ``sort_by`` orders rows within each written file (no shuffle), so row-group
    statistics let later range filters skip most of the file. Filters on
    ``partition_by`` read only the folders that they need.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def reading_in_tasks(spark: SparkSession, number: int):
    """Inside the block, files are read in at least ``number`` tasks, as far as their row groups allow.

    By default Spark divides files by their compressed bytes, which says little about the rows in them.
    """
    setting = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, max(number, int(before or spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def publish_version(spark: SparkSession, folder: str, path: str) -> None:
    """Name ``path`` as the newest complete output kept under ``folder``.

    Outputs are never overwritten, so earlier readers are not disturbed and a
    failed run leaves the last complete one in force. The names are kept as text
    in ``<folder>/versions``, CSV files with a header and the columns ``version``
    and ``path``: any tool finds the newest output in the last of their lines, in
    that order.
    """
    try:
        version = _versions(spark, folder).agg({"version": "max"}).first()[0] + 1
    except AnalysisException:  # nothing has been published here yet
        version = 0
    row = spark.createDataFrame([(version, path)], "version long, path string")
    row.coalesce(1).write.mode("append").option("header", True).csv(f"{folder}/versions")


def latest_version(spark: SparkSession, folder: str) -> str:
    """The path of the newest complete output under ``folder``, from any session."""
    return _versions(spark, folder).orderBy(F.desc("version"), F.desc("path")).first()["path"]


def _versions(spark: SparkSession, folder: str):
    return spark.read.schema("version long, path string").option("header", True).csv(f"{folder}/versions")
