"""Batch-partitioned sink tables and the streaming source of landed responses."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schemas import LANDED_RESPONSES

BATCH = "batch_id"


def response_stream(
    spark: SparkSession,
    folder: str,
    pattern: str = "{api_responses}.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the landed responses of ``folder`` as a stream, under the declared schema.

    ``pattern`` matches files in the folder, and tables stored there as folders
    of part files, which are read whole. By default it is the one table
    ``api_responses.parquet``; a feed that lands a file at a time may use
    ``api_responses-*.parquet``. Braces around a name make it a pattern, which
    the file source needs in order to accept single files.
    """
    reader = spark.readStream.schema(LANDED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


class BatchLog:
    """A Parquet table written one micro-batch at a time, partitioned by ``batch_id``.

    ``extra_partitions`` adds partition columns after the batch id (such as the
    response kind). Writing batch ``n`` again replaces only partition ``n``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None, extra_partitions=()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.extra_partitions = tuple(extra_partitions)

    def write(self, df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH, *self.extra_partitions)
            .parquet(self.path)
        )

    def _stored(self) -> DataFrame | None:
        reader = self.spark.read
        if self.schema is not None:
            fields = list(self.schema.fields) + [T.StructField(BATCH, T.LongType())]
            fields += [T.StructField(p, T.StringType()) for p in self.extra_partitions if p not in self.schema.names]
            reader = reader.schema(T.StructType(fields))
        try:
            return reader.parquet(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
                return None
            raise

    def read(self) -> DataFrame:
        """All rows written so far; empty (with the declared schema) before the first batch."""
        stored = self._stored()
        if stored is not None:
            return stored
        if self.schema is None:
            raise FileNotFoundError(self.path)
        empty = self.spark.createDataFrame([], self.schema)
        return empty.withColumn(BATCH, F.lit(None).cast("bigint"))

    def before(self, batch_id: int) -> DataFrame:
        """Rows of batches before ``batch_id``: what a replayed batch must not see of itself."""
        return self.read().filter(F.col(BATCH) < batch_id)


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Run a ``foreachBatch`` query over everything available, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
