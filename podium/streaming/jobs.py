"""Streaming jobs: ingest, current tournaments, per-game prize totals, hourly counts.

Each job class holds its sink tables under one folder and exposes
``handle(batch, batch_id)`` for ``foreachBatch`` and ``result()`` for the
table its readers see. Restarting a job with the same folder and checkpoint
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium import session
from podium.operators import ingest
from podium.schemas import LANDED_RESPONSES
from podium.sources import responses as R
from podium.sources.keyed import KeyedTable
from podium.streaming.batches import BATCH, BatchLog, response_stream, run_to_end

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error_code", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)
INGEST_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("valid", T.BooleanType()),
        T.StructField("elements", T.IntegerType()),
    ]
)


class _Job:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"

    def run(self, stream: DataFrame) -> "_Job":
        """Process everything the stream has now, then stop; safe to call again later."""
        run_to_end(stream, self.handle, self.checkpoint)
        return self

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def result(self) -> DataFrame:
        raise NotImplementedError


class ResponseIngest(_Job):
    """Drop re-landed copies, split valid responses from quarantined ones.

    Sinks: ``responses`` (one row per response id with its verdict and element
    count), ``quarantine`` (the quarantined responses with code and message) and
    ``valid`` (the valid bodies, partitioned by kind). A copy of a response
    already written by an earlier batch is dropped; the check looks only at
    earlier batches, so a replayed batch still writes its own rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.responses = BatchLog(spark, f"{self.folder}/responses", INGEST_SCHEMA)
        self.quarantined = BatchLog(spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA)
        self.valid = BatchLog(spark, f"{self.folder}/valid", LANDED_RESPONSES, extra_partitions=("kind",))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_responses(batch)
        seen = self.responses.before(batch_id).select("response_id")
        new = parsed.join(seen, "response_id", "left_anti").persist()
        try:
            ok = F.col("reason").isNull()
            self.responses.write(
                new.select(
                    "response_id",
                    "kind",
                    "request_id",
                    "fetched_at",
                    ok.alias("valid"),
                    F.when(ok, R.element_count(F.col(R.PAYLOAD))).alias("elements"),
                ),
                batch_id,
            )
            self.quarantined.write(R.quarantine(new), batch_id)
            self.valid.write(R.valid(new).select(*LANDED_RESPONSES.names), batch_id)
        finally:
            new.unpersist()

    def result(self) -> DataFrame:
        return self.responses.read().dropDuplicates(["response_id"]).select(*INGEST_SCHEMA.names)

    def quarantine_table(self) -> DataFrame:
        return self.quarantined.read().dropDuplicates(["response_id"]).select(*QUARANTINE_SCHEMA.names)

    def valid_table(self, kind: str | None = None) -> DataFrame:
        out = self.valid.read().dropDuplicates(["response_id"])
        if kind is not None:
            out = out.filter(F.col("kind") == kind)
        return out.select(*LANDED_RESPONSES.names)


class TournamentStreamUpsert(_Job):
    """Keep the current-tournaments table up to date from the stream.

    Each micro-batch is merged into a table keyed by tournament and touches only
    the buckets of those it lists. The latest version wins, so a late, older
    fetch never replaces a newer one, and a batch that is replayed after an
    interruption changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.current = KeyedTable(spark, f"{self.folder}/current", ingest.empty_current(spark).schema, "TournamentId")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.current.merge(ingest.tournament_page_rows(R.parse_responses(batch)), ingest.upsert_latest)

    def result(self) -> DataFrame:
        return ingest.current_view(self.current.read())


RESULT_KINDS = ("solo_results", "team_results", "team_players")
PARSED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(R.PAYLOAD, T.VariantType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("TournamentId", T.LongType()),
        T.StructField("GameId", T.LongType()),
        T.StructField("payouts", T.LongType()),
        T.StructField("prize_usd", T.DecimalType(24, 2)),
    ]
)


class GamePrizeStreamTotals(_Job):
    """Running per-game prize totals from results, rosters and pages that land separately.

    Each micro-batch stores its page rows and valid result bodies, then
    recomputes the payouts of just the tournaments it touched from everything
    stored so far, and stores one total per touched tournament. A team's split
    is therefore counted as soon as its page, result and roster have all
    landed, in any order and however late. The per-game totals sum the latest
    total of each tournament.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = BatchLog(spark, f"{self.folder}/pages", ingest.empty_current(spark).schema)
        self.results = BatchLog(spark, f"{self.folder}/results", PARSED_SCHEMA)
        self.totals = BatchLog(spark, f"{self.folder}/totals", TOTALS_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_responses(batch).persist()
        try:
            pages = ingest.tournament_page_rows(parsed).filter(F.col("TournamentId").isNotNull())
            self.pages.write(pages.select(*ingest.STATE_COLUMNS), batch_id)
            results = R.valid(parsed).filter(F.col("kind").isin(*RESULT_KINDS))
            self.results.write(results.select(*PARSED_SCHEMA.names), batch_id)
            touched = (
                pages.select("TournamentId")
                .unionByName(results.select(F.col("request_id").alias("TournamentId")))
                .distinct()
            )
            self.totals.write(self._recompute(touched, batch_id), batch_id)
        finally:
            parsed.unpersist()

    def _recompute(self, touched: DataFrame, batch_id: int) -> DataFrame:
        upto = F.col(BATCH) <= batch_id
        pages = self.pages.read().filter(upto).drop(BATCH).join(touched, "TournamentId", "left_semi")
        state = ingest.upsert_latest(ingest.empty_current(self.spark), pages)
        named = state.withColumn("GameName", F.lit("")).select(*ingest.NAMED_COLUMNS)
        stored = self.results.read().filter(upto).drop(BATCH)
        stored = stored.join(touched.withColumnRenamed("TournamentId", "request_id"), "request_id", "left_semi")
        # A re-landed copy may sit in another batch; keep one copy of each response.
        stored = stored.dropDuplicates(["response_id"])
        parsed = stored.withColumns(
            {"reason": F.lit(None).cast("string"), "error_code": F.lit(None).cast("bigint"), "error": F.lit(None).cast("string")}
        )
        payouts = ingest.assemble_payouts(named, parsed)
        per = payouts.groupBy("TournamentId").agg(
            F.count(F.lit(1)).alias("payouts"), F.sum("PrizeUSD").cast("decimal(24,2)").alias("prize_usd")
        )
        return (
            named.select("TournamentId", "GameId")
            .join(per, "TournamentId", "left")
            .select(
                "TournamentId",
                "GameId",
                F.coalesce(F.col("payouts"), F.lit(0)).cast("bigint").alias("payouts"),
                "prize_usd",
            )
        )

    def result(self) -> DataFrame:
        latest = self.totals.read().groupBy("TournamentId").agg(
            F.max_by(F.struct("GameId", "payouts", "prize_usd"), F.col(BATCH)).alias("_t")
        )
        rows = latest.select("_t.*").filter(F.col("payouts") > 0)
        return rows.groupBy("GameId").agg(
            F.sum("payouts").cast("bigint").alias("payouts"), F.sum("prize_usd").cast("decimal(24,2)").alias("prize_usd")
        )


SEEN_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("invalid", T.BooleanType()),
    ]
)


class HourlyResponseCounts(_Job):
    """Responses per fetch hour and kind, late arrivals counted in their own hour.

    Each micro-batch stores the hour, kind and verdict of its responses; the
    counts are taken over distinct response ids, so re-landed copies count
    once however far apart they land.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = BatchLog(spark, f"{self.folder}/seen", SEEN_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_responses(batch)
        rows = parsed.select(
            "response_id",
            F.window("fetched_at", "1 hour").start.alias("window_start"),
            "kind",
            F.col("reason").isNotNull().alias("invalid"),
        )
        self.seen.write(rows, batch_id)

    def result(self) -> DataFrame:
        rows = self.seen.read().dropDuplicates(["response_id"])
        return rows.groupBy("window_start", "kind").agg(
            F.count(F.lit(1)).cast("bigint").alias("responses"),
            F.count_if(F.col("invalid")).cast("bigint").alias("invalid"),
        )


def _run(job_cls, spark: SparkSession, root: str, name: str) -> _Job:
    folder = session.new_run_dir(spark, name)
    job = job_cls(spark, folder)
    return job.run(response_stream(spark, root))


def response_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return _run(ResponseIngest, spark, root, "response_stream_ingest").result()


def tournament_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return _run(TournamentStreamUpsert, spark, root, "tournament_stream_upsert").result()


def game_prize_stream_totals(spark: SparkSession, root: str) -> DataFrame:
    return _run(GamePrizeStreamTotals, spark, root, "game_prize_stream_totals").result()


def hourly_response_counts(spark: SparkSession, root: str) -> DataFrame:
    return _run(HourlyResponseCounts, spark, root, "hourly_response_counts").result()
