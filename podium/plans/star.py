"""Staged tables to the published star schema and the reconciled clean payout fact.

Order of work: typed loads, exact then preferred deduplication of payouts,
cleaning, audits (bad dates, duplicate ids, key violations, orphan game ids),
the dimensions and facts, reconciliation, and the clean fact.
"""

from __future__ import annotations

import uuid
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import session
from podium.functions.money import CENT_SUM, CENTS
from podium.operators import cleaning, quality, star
from podium.schemas import PAYOUT_COLUMNS, PAYOUT_KEY, TOURNAMENT_COLUMNS
from podium.sources.staged import StagedTables, drop_load_position

PUBLISHED = ("dim_game", "dim_country", "fact_tournament", "fact_player_result")
END_MONTH = "EndMonth"
# How far a payout gets: it names no tournament, its tournament fails reconciliation, or it is in the clean fact.
NO_TOURNAMENT, UNRECONCILED, CLEAN = 0, 1, 2
FACT_ORDER = ["fate", "EndDate", "GameId", "TournamentId"]


class StarBuild:
    """Every intermediate table of the star build, as lazy DataFrames.

    ``keep_unknown_slots=True`` exempts payouts with no player from both
    deduplications, so the unknown slots of one team are not collapsed.
    ``task_rows`` is the number of payouts that a task sorts and groups in memory.
    """

    def __init__(
        self,
        staged: StagedTables,
        tolerance: float = 0.05,
        keep_unknown_slots: bool = False,
        materialize: bool = False,
        task_rows: int = cleaning.TASK_ROWS,
    ):
        self.staged = staged
        self.spark = staged.spark
        self.tolerance = tolerance
        self.keep_unknown_slots = keep_unknown_slots
        self._materialize = materialize
        self.task_rows = task_rows

    def _keep(self, df: DataFrame, name: str, sort_by=()) -> DataFrame:
        return session.materialize(df, name, sort_by) if self._materialize else df

    # typed loads
    @cached_property
    def tournaments_typed(self) -> DataFrame:
        return self.staged.tournaments()

    @cached_property
    def payouts_typed(self) -> DataFrame:
        return self.staged.player_results()

    @cached_property
    def games_typed(self) -> DataFrame:
        return self.staged.games()

    # deduplication
    @cached_property
    def payout_row_ids(self) -> DataFrame:
        return drop_load_position(cleaning.assign_row_id(self.payouts_typed))

    @cached_property
    def payouts_ordered(self) -> DataFrame:
        return cleaning.with_load_order(self.payouts_typed)

    def _dedup(self, df: DataFrame, step, **alone) -> DataFrame:
        """``step`` over the payouts it may merge; the exempt ones get the columns ``alone`` instead."""
        if not self.keep_unknown_slots:
            return step(df)
        unknown = df.filter(F.col("PlayerId").isNull()).withColumns(alone)
        known = step(df.filter(F.col("PlayerId").isNotNull()))
        return known.unionByName(unknown.select(known.columns))

    @cached_property
    def _exact(self) -> list[DataFrame]:
        """Distinct payouts with the number of rows ``loaded`` for each, gathered by tournament; then those of very large tournaments."""
        loaded = F.count(F.lit(1)).alias("loaded")
        step = lambda df: cleaning.dedup_exact(df, also=[loaded])
        parts = cleaning.gather(self.payouts_ordered, self.payouts_typed, rows=self.task_rows)
        return [self._dedup(part, step, loaded=F.lit(1).cast("long")) for part in parts if part is not None]

    @cached_property
    def _preferred(self) -> list[DataFrame]:
        """The preferred payouts with the rows ``loaded`` for their key, and number and prize of the ``outranked`` ones."""
        prize = F.coalesce("PrizeUSD", F.lit(0).cast(CENTS))
        also = [F.sum("loaded").alias("loaded"), (F.count(F.lit(1)) - 1).alias("outranked"), F.sum(prize).alias("_usd")]
        step = lambda df: cleaning.dedup_by_preference(df, also=also)
        parts = [self._dedup(part, step, outranked=F.lit(0).cast("long"), _usd=prize.cast(CENT_SUM)) for part in self._exact]
        return [part.withColumn("outranked_usd", (F.col("_usd") - prize).cast(CENT_SUM)).drop("_usd") for part in parts]

    @cached_property
    def payouts_exact(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._exact)

    @cached_property
    def payouts_preferred(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self._preferred)

    # cleaning
    @cached_property
    def payouts_clean(self) -> DataFrame:
        return cleaning.clean_payouts(self.payouts_preferred)

    def judge_payouts(self, fact_tournament: DataFrame) -> DataFrame:
        """The cleaned payouts with their ``fate``: ``NO_TOURNAMENT``, ``UNRECONCILED`` or ``CLEAN``.

        Deduplication, cleaning and reconciliation share the one shuffle that
        gathers the payouts by tournament.
        """
        usual, *large = [cleaning.clean_payouts(part) for part in self._preferred]
        parts = [quality.mark_unreconciled(usual, fact_tournament, self.tolerance)]
        for part in large:
            part = session.materialize(part, "large_tournaments")
            parts.append(quality.mark_unreconciled(part, fact_tournament, self.tolerance, gathered=False))
        fate = F.when(F.col("TournamentId").isNull(), NO_TOURNAMENT).when(F.col("unreconciled"), UNRECONCILED).otherwise(CLEAN)
        judged = reduce(DataFrame.unionByName, parts).withColumn("fate", fate)
        return judged.select(*PAYOUT_COLUMNS, "loaded", "outranked", "outranked_usd", "fate")

    def reading_payouts(self):
        """A block in which tasks read few enough payouts to sort them in memory before they are shuffled.

        Sorting alone takes a quarter of the memory that a payout needs in the steps after the shuffle.
        """
        return session.reading_in_tasks(self.spark, -(-self.payouts_typed.count() // (4 * self.task_rows)))

    @cached_property
    def payouts_judged(self) -> DataFrame:
        tournaments = self.fact_tournament
        if not self._materialize:
            return self.judge_payouts(tournaments)
        with self.reading_payouts():
            return session.materialize(self.judge_payouts(tournaments), "payouts", FACT_ORDER, ["fate"])

    @cached_property
    def games_clean(self) -> DataFrame:
        return cleaning.clean_games(self.games_typed)

    @cached_property
    def tournaments_clean(self) -> DataFrame:
        return cleaning.clean_tournaments(self.tournaments_typed, self.games_clean)

    # audits
    def bad_dates(self) -> DataFrame:
        return quality.bad_date_rows(self.tournaments_clean)

    def duplicate_tournament_ids(self) -> DataFrame:
        return quality.duplicate_keys(self.tournaments_typed, ["TournamentId"])

    def payout_key_violations(self) -> DataFrame:
        return quality.key_violations(self.payouts_typed, PAYOUT_KEY, "unique")

    def orphan_game_references(self, fact_tournament=None, fact_player_result=None, dim_game=None) -> DataFrame:
        dim = dim_game if dim_game is not None else self.dim_game
        ft = fact_tournament if fact_tournament is not None else self.fact_tournament
        fp = fact_player_result if fact_player_result is not None else self.fact_player_result
        return quality.orphan_keys(ft, dim, "GameId", "fact_tournament").unionByName(
            quality.orphan_keys(fp, dim, "GameId", "fact_player_result")
        )

    # star
    @cached_property
    def dim_game(self) -> DataFrame:
        return star.dim_game(self.games_clean, self.tournaments_clean)

    @cached_property
    def dim_country(self) -> DataFrame:
        return star.dim_country(self.payouts_clean)

    @cached_property
    def fact_tournament(self) -> DataFrame:
        return self._keep(star.fact_tournament(self.tournaments_clean), "fact_tournament", ["TournamentId"])

    @cached_property
    def fact_player_result(self) -> DataFrame:
        if self._materialize:
            return self.payouts_judged.filter(F.col("fate") != NO_TOURNAMENT).select(*PAYOUT_COLUMNS)
        return star.fact_player_result(self.payouts_clean)

    # reconciliation
    def reconciliation(self, fact_tournament=None, fact_player_result=None) -> DataFrame:
        ft = fact_tournament if fact_tournament is not None else self.fact_tournament
        fp = fact_player_result if fact_player_result is not None else self.fact_player_result
        return quality.prize_reconciliation(ft, fp)

    def clean_fact(self, fact_tournament=None, fact_player_result=None) -> DataFrame:
        if fact_tournament is None and fact_player_result is None:
            return self._clean_fact
        fp = fact_player_result if fact_player_result is not None else self.fact_player_result
        return quality.exclude_unreconciled(fp, self.reconciliation(fact_tournament, fp), self.tolerance)

    @cached_property
    def _clean_fact(self) -> DataFrame:
        return self.payouts_judged.filter(F.col("fate") == CLEAN).select(*PAYOUT_COLUMNS)


class PublishedStar:
    """A published snapshot of the star schema, the audits and the clean fact."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def latest(cls, spark: SparkSession, folder: str | None = None) -> PublishedStar:
        """The newest complete star under ``folder``, from whichever session published it."""
        return cls(spark, session.latest_version(spark, folder or _star_folder(spark)))

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.root}/{name}")
        if name == "fact_player_result":
            df = df.select(*PAYOUT_COLUMNS)
        if name == "fact_tournament":
            df = df.select(*TOURNAMENT_COLUMNS)
        return df

    def clean_fact(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/clean_payout_fact").select(*PAYOUT_COLUMNS)

    def register_views(self) -> None:
        for name in PUBLISHED:
            self.table(name).createOrReplaceTempView(name)
        self.spark.read.parquet(f"{self.root}/prize_reconciliation").createOrReplaceTempView("prize_reconciliation")
        self.clean_fact().createOrReplaceTempView("fact_player_result_clean")


def _write_fact(df: DataFrame, path: str) -> None:
    """Store the payout fact partitioned by end month.

    Rows are sorted within each task by month, game and tournament, so a task
    writes one month's file at a time and row groups carry tight game and
    tournament statistics for later filters.
    """
    dated = df.withColumn(END_MONTH, F.date_format("EndDate", "yyyy-MM"))
    (
        dated.sortWithinPartitions(END_MONTH, "GameId", "TournamentId")
        .write.mode("errorifexists")
        .partitionBy(END_MONTH)
        .parquet(path)
    )


def _star_folder(spark: SparkSession) -> str:
    return f"{session.shared_root(spark)}/podium/star"


def new_star_root(spark: SparkSession, folder: str | None = None) -> str:
    """A fresh folder for one snapshot under ``folder``."""
    return f"{folder or _star_folder(spark)}/run-{uuid.uuid4().hex}"


def publish_star(build: StarBuild, folder: str | None = None, root: str | None = None) -> PublishedStar:
    """Write the star, audits, reconciliation and clean fact into a new snapshot under ``folder``.

    Each table is replaced in full: once a rerun's snapshot is complete,
    ``PublishedStar.latest(spark, folder)`` opens it and the views point at it,
    so readers never see a half-written table. All of
    them are computed from the written staging tables, so the
    deduplication runs once. ``root`` is a folder from ``new_star_root`` that holds
    tables to be published with the star.
    """
    spark = build.spark
    folder = folder or _star_folder(spark)
    root = root or new_star_root(spark, folder)
    # The cleaned staging tables feed two published tables each; compute them once.
    tournaments = build.tournaments_clean
    tournaments.write.mode("errorifexists").parquet(f"{root}/staging_tournaments_clean")
    tournaments = spark.read.schema(tournaments.schema).parquet(f"{root}/staging_tournaments_clean")
    with build.reading_payouts():
        payouts = build.judge_payouts(star.fact_tournament(tournaments))
        judged = payouts.sortWithinPartitions(*FACT_ORDER).write.mode("errorifexists").partitionBy("fate")
        judged.parquet(f"{root}/staging_payouts_clean")
    payouts = spark.read.schema(payouts.schema).parquet(f"{root}/staging_payouts_clean")
    star.dim_game(build.games_clean, tournaments).write.mode("errorifexists").parquet(f"{root}/dim_game")
    star.dim_country(payouts).write.mode("errorifexists").parquet(f"{root}/dim_country")
    star.fact_tournament(tournaments).write.mode("errorifexists").parquet(f"{root}/fact_tournament")
    _write_fact(star.fact_player_result(payouts), f"{root}/fact_player_result")
    snap = PublishedStar(spark, root)
    ft = snap.table("fact_tournament")
    fp = snap.table("fact_player_result")
    dg = snap.table("dim_game")
    audits = {
        "audit_bad_dates": quality.bad_date_rows(ft),
        "audit_duplicate_tournament_ids": build.duplicate_tournament_ids(),
        "audit_payout_key_violations": quality.repeated_keys(payouts, PAYOUT_KEY, "loaded"),
        "audit_orphan_game_references": build.orphan_game_references(ft, fp, dg),
    }
    for name, df in audits.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
    build.reconciliation(ft, fp).write.mode("errorifexists").parquet(f"{root}/prize_reconciliation")
    clean = payouts.filter(F.col("fate") == CLEAN).select(*PAYOUT_COLUMNS)
    clean.write.mode("errorifexists").parquet(f"{root}/clean_payout_fact")
    session.publish_version(spark, folder, root)
    snap.register_views()
    return snap
