"""A sponsor's title mix against hand-computed steps and a search over all games."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

from podium.operators.title_mix import sponsor_title_mix

PRIZES = "GameId long, CountryCode string, prize_usd decimal(24,2)"


def mix(spark, rows):
    table = spark.createDataFrame([(g, c, None if p is None else Decimal(p)) for g, c, p in rows], PRIZES)
    return [tuple(r) for r in sponsor_title_mix(table).collect()]


def by_search(rows):
    games = {}
    for game, country, prize in rows:
        games.setdefault(game, {}).setdefault(country, 0)
        games[game][country] += prize
    together = lambda chosen: {c: sum(games[g].get(c, 0) for g in chosen) for g in chosen for c in games[g]}
    hhi = lambda prizes: Fraction(sum(p * p for p in prizes.values()), sum(prizes.values()) ** 2)
    chosen = [min(games, key=lambda g: (-sum(games[g].values()), g))]
    while rest := [g for g in games if g not in chosen]:
        best = min(rest, key=lambda g: (hhi(together([*chosen, g])), g))
        if hhi(together([*chosen, best])) >= hhi(together(chosen)):
            break
        chosen.append(best)
    return chosen


def test_games_are_added_while_they_spread_the_prize(spark):
    rows = [(1, "US", 60), (1, "KR", 20), (2, "KR", 40), (3, "US", 10), (None, "DE", 99), (4, "FR", None), (5, "FR", 0)]
    assert mix(spark, rows) == [(1, 1, Decimal("80.00"), 2, 0.625), (2, 2, Decimal("120.00"), 2, 0.5)]


def test_ties_go_to_the_smaller_id_and_no_prize_gives_no_mix(spark):
    assert [r[1] for r in mix(spark, [(9, "US", 5), (3, "KR", 5), (4, "DE", 5)])] == [3, 4, 9]
    assert mix(spark, []) == []


def test_steps_equal_a_search_over_all_games(spark):
    random.seed(3)
    for _ in range(3):
        rows = [(g, c, random.randint(1, 9)) for g in range(8) for c in random.sample("ABCDEF", random.randint(1, 3))]
        assert [r[1] for r in mix(spark, rows)] == by_search(rows)
