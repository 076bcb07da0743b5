"""Landed API responses: re-landed copies, quarantine and flattening into typed rows.

Bodies are parsed once into a ``VARIANT`` with ``try_parse_json``: text that is
not JSON gives NULL instead of failing the job, and members are read by name
with ``try_variant_get``, which casts (``10034370.0`` reads as a whole number)
and gives NULL for a missing member, a JSON null or an impossible cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = "payload"

# Members read from each kind of body, with the type each is read as.
TOURNAMENT_FIELDS = [
    ("TournamentId", "bigint"),
    ("GameId", "bigint"),
    ("TournamentName", "string"),
    ("StartDate", "string"),
    ("EndDate", "string"),
    ("Location", "string"),
    ("Teamplay", "int"),
    ("TotalUSDPrize", "double"),
]
SOLO_RESULT_FIELDS = [
    ("PlayerId", "bigint"),
    ("CountryCode", "string"),
    ("PrizeUSD", "double"),
    ("Prize", "double"),
]
TEAM_RESULT_FIELDS = [
    ("TournamentTeamId", "bigint"),
    ("PrizeUSD", "double"),
    ("Prize", "double"),
    ("UnknownPlayerCount", "int"),
]
ROSTER_FIELDS = [
    ("TournamentTeamId", "bigint"),
    ("PlayerId", "bigint"),
    ("CountryCode", "string"),
]


def member(v: Column, name: str, type_: str) -> Column:
    """A top-level member of a JSON object, cast; NULL when missing, null or not castable."""
    return F.try_variant_get(v, f"$.{name}", type_)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; re-landed copies are identical, so any copy will do."""
    return responses.dropDuplicates(["response_id"])


def parse_body(body: Column) -> Column:
    """The whole body as a ``VARIANT``, or NULL if it is not exactly one JSON value.

    Spark's parser stops behind the first value of a text. Inside a list of its
    own, which is the only member of an object, anything around the value shows.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":['), body, F.lit("]}")))
    values = F.try_variant_get(wrapped, "$.body", "array<variant>")
    members = F.try_variant_get(wrapped, "$", "map<string,variant>")
    return F.when((F.size(values) == 1) & (F.size(members) == 1), F.get(values, 0))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with the parsed body and the quarantine verdict.

    ``reason`` is ``not_json`` for text that is not one JSON value, ``api_error`` for an
    object with an ``ErrorCode`` member (present, even if null), NULL otherwise.
    """
    parsed = distinct_responses(responses).withColumn(PAYLOAD, parse_body(F.col("body")))
    v = F.col(PAYLOAD)
    has_error = F.try_variant_get(v, "$.ErrorCode", "variant").isNotNull()
    reason = F.when(v.isNull(), F.lit("not_json")).when(has_error, F.lit("api_error"))
    return parsed.withColumns(
        {
            "reason": reason,
            "error_code": F.when(reason == "api_error", member(v, "ErrorCode", "bigint")),
            "error": F.when(reason == "api_error", member(v, "Error", "string")),
        }
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Responses set aside: not JSON, or an API error object, with code and message."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "response_id", "kind", "request_id", "fetched_at", "reason", "error_code", "error"
    )


def valid(parsed: DataFrame, kind: str | None = None) -> DataFrame:
    """Responses that passed quarantine, optionally of one kind."""
    out = parsed.filter(F.col("reason").isNull())
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


def elements(v: Column) -> Column:
    """The items of a body: an array's elements, or a single object as a one-element list."""
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array(v))


def element_count(v: Column) -> Column:
    """Number of items of a valid body: array length, or 1 for a single value."""
    return F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(1)).cast("int")


def flatten(valid_responses: DataFrame, fields, request_as: str | None = None) -> DataFrame:
    """One typed row per element of each valid body, with its 0-based ``position``.

    ``request_as`` names the column that carries the response's ``request_id``
    (the tournament id of result and roster responses).
    """
    base = ["response_id", "fetched_at"]
    if request_as:
        base_cols = [*base, F.col("request_id").alias(request_as)]
    else:
        base_cols = base
    exploded = valid_responses.select(*base_cols, F.posexplode(elements(F.col(PAYLOAD))).alias("position", "_e"))
    e = F.col("_e")
    typed = [member(e, name, t).alias(name) for name, t in fields]
    keep = ["response_id", F.col("position").cast("int").alias("position"), "fetched_at"]
    if request_as:
        keep.append(request_as)
    return exploded.select(*keep, *typed)


def latest_response_per_request(valid_responses: DataFrame, kind: str) -> DataFrame:
    """For each request of a kind, the id of its latest valid response (fetched_at, then id)."""
    rows = valid_responses.filter(F.col("kind") == kind)
    return rows.groupBy("request_id").agg(
        F.max_by(F.col("response_id"), F.struct(F.col("fetched_at"), F.col("response_id"))).alias("response_id")
    )
