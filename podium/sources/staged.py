"""Staged tables: reading them with declared schemas and typing their columns.

The staged tables are keyed by load order (row order within files, files in
path order). Parquet files expose that as ``_metadata.file_path`` and
``_metadata.row_index``; the typed loads carry them as ``_file`` and ``_pos``
so later steps can break ties without ``monotonically_increasing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.functions.dates import parse_iso_date
from podium.functions.money import to_cents
from podium.session import materialize

LOAD_FILE = "_file"
LOAD_POS = "_pos"


def read_parquet_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table under its declared schema, with its load position."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(LOAD_FILE),
        F.col("_metadata.row_index").alias(LOAD_POS),
    )


def read_csv_table(spark: SparkSession, path: str, schema, multiline: bool = True) -> DataFrame:
    """Read a CSV folder with one header row per file, columns bound by position.

    ``multiline=True`` keeps quoted line breaks inside a field; it reads each file
    as one split, so the position within a file is a row number over that file.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = df.select("*", F.col("_metadata.file_path").alias(LOAD_FILE), F.monotonically_increasing_id().alias("_seq"))
    # Rows of one file are contiguous and in order within its split, so a row's
    # position is its id minus the file's first id. The ids depend on how a scan
    # packs its files, so they are stored before both sides read them.
    df = materialize(df, "csv_rows")
    firsts = materialize(df.groupBy(LOAD_FILE).agg(F.min("_seq").alias("_first")), "load_order")
    return (
        df.join(firsts, LOAD_FILE)
        .withColumn(LOAD_POS, F.col("_seq") - F.col("_first"))
        .drop("_seq", "_first")
    )


def tournaments_typed(raw: DataFrame) -> DataFrame:
    """Typed staged tournaments: every row kept, dates parsed, pool rounded to cents."""
    return raw.select(
        F.col("tournament_id").cast("bigint").alias("TournamentId"),
        F.col("game_id").cast("bigint").alias("GameId"),
        F.col("tournament_name").alias("TournamentName"),
        parse_iso_date("start_date").alias("StartDate"),
        parse_iso_date("end_date").alias("EndDate"),
        F.col("location").alias("Location"),
        F.col("teamplay").cast("string").alias("Teamplay"),
        to_cents(F.col("total_usd_prize")).alias("TotalUSDPrize"),
        F.col("game_name").alias("GameName"),
        F.col("year").cast("int").alias("Year"),
        LOAD_FILE,
        LOAD_POS,
    )


def player_results_typed(raw: DataFrame) -> DataFrame:
    """Typed staged payouts: float-written player ids made whole, prizes rounded to cents."""
    return raw.select(
        F.col("tournament_id").cast("bigint").alias("TournamentId"),
        F.col("game_id").cast("bigint").alias("GameId"),
        F.col("game_name").alias("GameName"),
        F.col("tournament_name").alias("TournamentName"),
        parse_iso_date("end_date").alias("EndDate"),
        F.col("player_id").try_cast("decimal(20,0)").try_cast("bigint").alias("PlayerId"),
        F.col("country_code").alias("CountryCode"),
        to_cents(F.col("prize_usd")).alias("PrizeUSD"),
        F.col("teamplay").cast("string").alias("Teamplay"),
        F.col("valorant_region").alias("ValorantRegion"),
        F.col("valorant_stage").alias("ValorantStage"),
        LOAD_FILE,
        LOAD_POS,
    )


def games_typed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("game_id").cast("bigint").alias("GameId"),
        F.col("game_name").alias("GameName"),
        LOAD_FILE,
        LOAD_POS,
    )


def drop_load_position(df: DataFrame) -> DataFrame:
    return df.drop(LOAD_FILE, LOAD_POS)


class StagedTables:
    """The three staged tables of one folder, read with declared schemas.

    ``fmt="parquet"`` reads ``<root>/<name>.parquet``; ``fmt="csv"`` reads the
    CSV folders ``<root>/<name>`` that an extract writes.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def _read(self, name: str, schema) -> DataFrame:
        if self.fmt == "parquet":
            return read_parquet_table(self.spark, f"{self.root}/{name}.parquet", schema)
        return read_csv_table(self.spark, f"{self.root}/{name}", schema)

    def tournaments_raw(self) -> DataFrame:
        return self._read("tournaments", schemas.STAGED_TOURNAMENTS)

    def player_results_raw(self) -> DataFrame:
        return self._read("player_results", schemas.STAGED_PLAYER_RESULTS)

    def games_raw(self) -> DataFrame:
        return self._read("games", schemas.STAGED_GAMES)

    def tournaments(self) -> DataFrame:
        return tournaments_typed(self.tournaments_raw())

    def player_results(self) -> DataFrame:
        return player_results_typed(self.player_results_raw())

    def games(self) -> DataFrame:
        return games_typed(self.games_raw())


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed API responses table ``<root>/api_responses.parquet``."""
    return spark.read.schema(schemas.LANDED_RESPONSES).parquet(f"{root.rstrip('/')}/api_responses.parquet")
