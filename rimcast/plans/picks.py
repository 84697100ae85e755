"""Projections for upcoming games and the top player picks for each date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    signum,
    when,
)

from rimcast.functions.scoring import (
    POSITION_GROUPS,
    RANK_DECIMALS,
    adjust_for_defence,
    position_group,
)
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import first_row_per_key, top_k
from rimcast.plans.game_log import MEASURES
from rimcast.plans.schedules import FIXTURE_ORDER
from rimcast.sources.scratch import materialize_all

# Distinct blends differ by at least 0.0025, so a factor at least this large cannot create ties.
MIN_ORDER_PRESERVING_FACTOR = 0.001

_TEAM_POSITION_KEYS = ["team", "pos_group"]


def project_next_games(
    blends: DataFrame, upcoming: DataFrame, impact: DataFrame
) -> DataFrame:
    """Adjust each blended projection for the defence of the team's next opponent."""
    next_games = first_row_per_key(upcoming, ["team"], FIXTURE_ORDER)
    players = blends.withColumn("pos_group", position_group(col("pos")))
    matchups = lookup_join(
        lookup_join(players, next_games, "team"),
        impact,
        ["pos_group", "opponent"],
        "left",
    )
    measure_impact = coalesce(
        *(when(col("measure") == name, col(f"{name}_impact")) for name in MEASURES)
    )
    return matchups.select(
        "roster_id",
        "measure",
        "player",
        "team",
        "game_date",
        "opponent",
        "pos_group",
        "blend",
        measure_impact.alias("impact"),
        adjust_for_defence(col("blend"), measure_impact).alias("projection"),
    )


def compute_schedule_strength(upcoming: DataFrame, impact: DataFrame) -> DataFrame:
    """Average the defensive impact of upcoming opponents for each team and position group."""
    by_group = upcoming.withColumn("pos_group", explode(lit(list(POSITION_GROUPS))))
    games = lookup_join(by_group, impact, ["pos_group", "opponent"], "left")
    return games.groupBy(*_TEAM_POSITION_KEYS).agg(
        count("*").alias("n_games"),
        count("fantasy_impact").alias("n_rated"),
        count_if(col("fantasy_impact") > 0).alias("n_soft"),
        *(avg(f"{name}_impact").alias(f"{name}_impact") for name in MEASURES),
    )


def select_top_picks(
    blends: DataFrame, upcoming: DataFrame, impact: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` distinct players per upcoming date, projected from fantasy blends."""
    pos_group = position_group(col("pos")).alias("pos_group")
    fantasy_impact = impact.select("pos_group", "opponent", "fantasy_impact").dropna()
    players, matchups = materialize_all(
        blends.select("roster_id", "player", "team", pos_group, "blend"),
        lookup_join(upcoming, fantasy_impact, "opponent"),
    )
    candidates = _get_candidate_pairs(players, matchups, k).select(
        "game_date",
        "roster_id",
        "player",
        "team",
        "opponent",
        adjust_for_defence(col("blend"), col("fantasy_impact")).alias("projection"),
    )
    rank_order = [-F.round("projection", RANK_DECIMALS), "roster_id", "opponent"]
    deduplicated = first_row_per_key(candidates, ["game_date", "player"], rank_order)
    return top_k(deduplicated, ["game_date"], rank_order, k, "pick_no").select(
        "game_date", "pick_no", "roster_id", "player", "team", "opponent", "projection"
    )


def _get_candidate_pairs(players: DataFrame, matchups: DataFrame, k: int) -> DataFrame:
    """Return the player-game pairs that could rank in a date's top ``k``.

    A matchup scales all blends of a team and position by one factor, which preserves their order,
    or reverses it if the factor is negative. Only the top ``k`` distinct players in that order need
    to be joined to the game, regardless of roster size. Matchups whose factor is close enough to 0
    to create ties are joined to all players of the team and position.
    """
    factor = 1 + col("fantasy_impact")
    is_prunable = F.abs(factor) >= MIN_ORDER_PRESERVING_FACTOR
    group_keys = [*_TEAM_POSITION_KEYS, "sign"]
    rank_order = [-col("sign") * F.round("blend", RANK_DECIMALS), "roster_id"]
    signed_players = players.selectExpr("*", "explode(array(1d, -1d)) AS sign")
    deduplicated = first_row_per_key(
        signed_players, [*group_keys, "player"], rank_order
    )
    top_players = top_k(deduplicated, group_keys, rank_order, k, "place").drop("place")

    prunable_matchups = matchups.filter(is_prunable).withColumn("sign", signum(factor))
    return (
        lookup_join(prunable_matchups, top_players, group_keys)
        .drop("sign")
        .unionByName(
            lookup_join(players, matchups.filter(~is_prunable), _TEAM_POSITION_KEYS)
        )
    )
