"""Measure the effect of teammate absences on player fantasy scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    least,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from rimcast.functions.scoring import RANK_DECIMALS
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import top_k
from rimcast.plans.game_log import filter_played_games
from rimcast.sources.scratch import materialize

_TEAM_SEASON_KEYS = ["season", "team"]
_PAIR_KEYS = [*_TEAM_SEASON_KEYS, "player", "teammate"]


def compute_absence_effects(games: DataFrame) -> DataFrame:
    """Compute each player's mean fantasy score with and without each teammate, by season and team.

    Only games between the teammate's first and last appearances are included, so games before
    joining or after leaving do not count as absences. Per-season game arrays are joined and
    aggregated within each row, so the log is shuffled once and player pairs are never shuffled.
    """
    player_seasons = materialize(_collect_player_seasons(games))
    teammates = player_seasons.select(
        *_TEAM_SEASON_KEYS,
        col("player").alias("teammate"),
        array_min("games.game_date").alias("joined"),
        array_max("games.game_date").alias("left"),
        array_compact("games.game_id").alias("appearances"),
    )
    pairs = lookup_join(player_seasons, teammates, _TEAM_SEASON_KEYS).filter(
        "player != teammate"
    )
    return (
        _aggregate_pair_totals(pairs)
        .filter("n_with > 0 AND n_span > n_with")
        .selectExpr(
            *_PAIR_KEYS,
            "n_with",
            "n_span - n_with AS n_without",
            "total_with / n_with AS fantasy_with",
            "(total_span - total_with) / (n_span - n_with) AS fantasy_without",
        )
        .withColumn("gain", col("fantasy_without") - col("fantasy_with"))
    )


def _collect_player_seasons(games: DataFrame) -> DataFrame:
    """Collect the ``games`` played per season, team and player, deduplicated and sorted by ID."""
    keys = [*_TEAM_SEASON_KEYS, "player"]
    game_struct = struct("game_id", "game_date", "fantasy")
    return (
        filter_played_games(games)
        .select(
            *_TEAM_SEASON_KEYS,
            "player_name",
            "game_id",
            "game_date",
            "fantasy",
            "row_id",
        )
        .withColumnRenamed("player_name", "player")
        # Repartition up front so both aggregations share one shuffle.
        .repartition(*keys)
        .groupBy(*keys, "game_id")
        .agg(*(min_by(name, "row_id").alias(name) for name in ("game_date", "fantasy")))
        .groupBy(keys)
        .agg(sort_array(collect_list(game_struct)).alias("games"))
    )


def _aggregate_pair_totals(pairs: DataFrame) -> DataFrame:
    """Count games and sum the player's scores over the teammate's tenure and over shared games."""

    def add_score(total: Column, game: Column) -> Column:
        return coalesce(total + game.fantasy, total, game.fantasy)

    def add_score_if_shared(acc: Column, game: Column) -> Column:
        # Both arrays are sorted by ID, so only the next shared game can match.
        is_shared = game.game_id == get("shared", acc.n)
        updated = struct(
            (acc.n + 1).alias("n"), add_score(acc.total, game).alias("total")
        )
        return when(is_shared, updated).otherwise(acc)

    in_span = F.filter(
        "games", lambda game: game.game_date.between(pairs.joined, pairs.left)
    )
    shared_ids = sort_array(array_intersect("in_span.game_id", "appearances"))
    null_total = lit(None).cast("long")
    initial_acc = struct(lit(0).alias("n"), null_total.alias("total"))
    totals = struct(
        size("in_span").cast("long").alias("n_span"),
        size("shared").cast("long").alias("n_with"),
        aggregate("in_span", null_total, add_score).alias("total_span"),
        aggregate("in_span", initial_acc, add_score_if_shared).total.alias(
            "total_with"
        ),
    )
    return (
        pairs.withColumn("in_span", in_span).withColumn("shared", shared_ids)
        # The generator blocks predicate pushdown, which would recompute the totals for each filter.
        .select(*_PAIR_KEYS, inline(array(totals)))
    )


def find_absence_beneficiaries(
    games: DataFrame, availability: DataFrame, min_games: int
) -> DataFrame:
    """For each available player, find the sidelined teammate whose absence gives the largest gain.

    ``games`` must cover a single season. A gain requires at least ``min_games`` games both with and
    without the teammate. Only teams with a player currently out are processed.
    """
    statuses = materialize(availability.select("team", "player", "is_out").distinct())
    absent_teammates = statuses.filter("is_out").select(
        "team", col("player").alias("teammate")
    )
    effects = compute_absence_effects(
        lookup_join(games, absent_teammates, "team", "left_semi")
    )
    gain = F.round("gain", RANK_DECIMALS)
    candidates = (
        effects.filter((least("n_with", "n_without") >= min_games) & (gain > 0))
        .join(absent_teammates, ["team", "teammate"], "left_semi")
        .join(statuses.filter("NOT is_out"), ["team", "player"], "left_semi")
    )
    top_gains = top_k(
        candidates, ["team", "player"], [gain.desc(), "teammate"], 1, "place"
    )
    return top_gains.select(*effects.drop("season").columns)
