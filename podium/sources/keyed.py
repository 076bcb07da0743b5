"""A stored table that is merged into by key, a few buckets at a time.

Rows are spread over buckets by a hash of their key. A merge reads the buckets that
its new rows fall into, writes them anew under a folder of its own and then names
those folders in one small file. Until that file is complete readers see the earlier
buckets, so a merge that was interrupted can simply be run again, and what a merge
reads and writes depends on the keys it brings, not on how long the table has grown.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.session import materialize

_BUCKET = "_bucket"
_STATE = "version long, buckets int, bucket int, path string"


class KeyedTable:
    """The table under ``folder``, found again from any session; one writer at a time.

    ``buckets`` counts for a new table, which keeps that number. Choose it so that
    a bucket fits in a task.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str, buckets: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.key = key
        self._new_buckets = buckets

    def _state(self) -> list:
        """The folder of each bucket that has rows, as last named."""
        try:
            named = self.spark.read.schema(_STATE).parquet(f"{self.folder}/state")
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return []
            raise
        last = F.max_by(F.struct("version", "buckets", "path"), F.struct("version", "path"))
        return named.groupBy("bucket").agg(last.alias("s")).select("bucket", "s.*").collect()

    def _read(self, state: list) -> DataFrame:
        if not state:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[r["path"] for r in state])

    def read(self) -> DataFrame:
        """All rows; none before the first merge."""
        return self._read(self._state())

    def merge(self, rows: DataFrame, fold: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets that ``rows`` fall into by ``fold(their present rows, rows)``.

        ``fold`` must not lose keys. If folding the same rows in once more changes
        nothing, a merge may be repeated at any time. Rows without a key are left out.
        """
        state = self._state()
        buckets = state[0]["buckets"] if state else self._new_buckets
        bucket = F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")
        rows = materialize(rows.filter(F.col(self.key).isNotNull()), "keyed_rows")
        touched = {r[0] for r in rows.select(bucket).distinct().collect()}
        if not touched:
            return
        merged = fold(self._read([r for r in state if r["bucket"] in touched]), rows)
        path = f"{self.folder}/data/run-{uuid.uuid4().hex}"
        placed = merged.select(*self.schema.names, bucket.alias(_BUCKET)).repartition(len(touched), _BUCKET)
        placed.write.mode("errorifexists").partitionBy(_BUCKET).parquet(path)
        version = max((r["version"] for r in state), default=0) + 1
        named = [(version, buckets, b, f"{path}/{_BUCKET}={b}") for b in sorted(touched)]
        self.spark.createDataFrame(named, _STATE).coalesce(1).write.mode("append").parquet(f"{self.folder}/state")
