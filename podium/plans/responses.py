"""Landed API responses to current tournaments, game names and payouts."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import session
from podium.operators import ingest
from podium.schemas import GAME_CSV, PAYOUT_CSV, TOURNAMENT_CSV
from podium.sources import responses as R
from podium.sources.csvio import csv_export, csv_typed_load

REPORT_DATE = "2025-09-07"


class ResponseBuild:
    """Every step from landed responses to the extract, as lazy DataFrames.

    ``materialize=True`` checkpoints the parsed responses once, so the bodies
    are parsed a single time however many steps read them.
    """

    def __init__(
        self,
        responses: DataFrame,
        as_of=REPORT_DATE,
        days: int = 365,
        names=(),
        materialize: bool = False,
    ):
        self.responses = responses
        self.spark: SparkSession = responses.sparkSession
        self.as_of = as_of
        self.days = days
        self.names = tuple(names)
        self._materialize = materialize

    @cached_property
    def parsed(self) -> DataFrame:
        parsed = R.parse_responses(self.responses)
        if not self._materialize:
            return parsed
        # The parsed body replaces the text, so the checkpoint holds each body once.
        return session.materialize(parsed.drop("body"))

    @cached_property
    def quarantine(self) -> DataFrame:
        return R.quarantine(self.parsed)

    @cached_property
    def page_rows(self) -> DataFrame:
        return ingest.tournament_page_rows(self.parsed)

    @cached_property
    def state(self) -> DataFrame:
        return ingest.upsert_latest(ingest.empty_current(self.spark), self.page_rows)

    @cached_property
    def current(self) -> DataFrame:
        return ingest.current_view(self.state)

    @cached_property
    def lookup(self) -> DataFrame:
        return ingest.game_name_lookup(self.page_rows, self.parsed)

    @cached_property
    def named(self) -> DataFrame:
        named = ingest.attach_game_name(self.current, self.lookup)
        return session.materialize(named, "tournaments_named") if self._materialize else named

    def recent(self) -> DataFrame:
        return ingest.recent_filter(self.named, self.as_of, self.days)

    def allowlisted(self, names) -> DataFrame:
        return ingest.allowlist_filter(self.named, names)

    @cached_property
    def payouts(self) -> DataFrame:
        return ingest.assemble_payouts(self.named, self.parsed)

    @cached_property
    def extracted_tournaments(self) -> DataFrame:
        return ingest.extracted_tournaments(self.named, self.as_of, self.days, self.names)

    @cached_property
    def extract_payouts(self) -> DataFrame:
        kept = self.extracted_tournaments.select("TournamentId")
        return self.payouts.join(kept, "TournamentId", "left_semi")


class ExtractFolders:
    """The CSV folders of one extract run: tournaments, games, payouts and failed responses."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def latest(cls, spark: SparkSession, folder: str | None = None) -> ExtractFolders:
        """The newest complete extract under ``folder``, from whichever session wrote it."""
        return cls(spark, session.latest_version(spark, folder or _extract_folder(spark)))

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def tournaments_path(self) -> str:
        return f"{self.root}/tournaments"

    @property
    def games_path(self) -> str:
        return f"{self.root}/games"

    @property
    def player_results_path(self) -> str:
        return f"{self.root}/player_results"

    def payouts(self) -> DataFrame:
        return csv_typed_load(self.spark, self.player_results_path, PAYOUT_CSV)

    def tournaments(self) -> DataFrame:
        return csv_typed_load(self.spark, self.tournaments_path, TOURNAMENT_CSV)

    def games(self) -> DataFrame:
        return csv_typed_load(self.spark, self.games_path, GAME_CSV)


def _extract_folder(spark: SparkSession) -> str:
    return f"{session.shared_root(spark)}/podium/extract"


def write_extract(build: ResponseBuild, folder: str | None = None) -> ExtractFolders:
    """Write the CSV folders of an extract under ``folder``, replacing the earlier one for readers.

    Each run writes folders of its own; once all are complete,
    ``ExtractFolders.latest(spark, folder)`` opens them instead of the earlier
    ones. The games folder holds the whole lookup, also games whose tournaments
    were filtered out, and ``quarantine`` lists the responses that were set
    aside, with code and message.
    """
    folder = folder or _extract_folder(build.spark)
    out = ExtractFolders(build.spark, f"{folder}/run-{uuid.uuid4().hex}")
    csv_export(build.extracted_tournaments, out.tournaments_path)
    csv_export(build.lookup.orderBy("GameId"), out.games_path)
    csv_export(build.extract_payouts, out.player_results_path)
    csv_export(build.quarantine, out.quarantine_path)
    session.publish_version(build.spark, folder, out.root)
    return out


def csv_roundtrip(df: DataFrame, root: str | None = None) -> DataFrame:
    """Write payouts to a fresh CSV folder and read them back under the declared schema."""
    root = root or session.new_run_dir(df.sparkSession, "csv")
    path = f"{root}/player_results"
    csv_export(df, path)
    return csv_typed_load(df.sparkSession, path, PAYOUT_CSV)


