"""Per-player performance and consistency aggregates."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    percentile_approx,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from rimcast.functions.cells import real_minutes
from rimcast.operators.ranking import top_k
from rimcast.plans.game_log import GAME_ORDER, MEASURES
from rimcast.plans.rosters import join_to_rosters

# Minimum sample size for a player's dispersion statistics to be meaningful.
MIN_GAMES = 3
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def coefficient_of_variation(column: str, window: WindowSpec | None = None) -> Column:
    """Divide the sample standard deviation by the absolute mean, over a group or window frame.

    The result is null if the mean is 0 or there are fewer than ``MIN_GAMES`` rows.
    """
    aggregates = (count(column), stddev_samp(column), avg(column))
    n, stddev, mean = (agg.over(window) if window else agg for agg in aggregates)
    return when(n >= MIN_GAMES, try_divide(stddev, F.abs(mean)))


def pooled_coefficient_of_variation(*columns: str) -> Column:
    """Divide the columns' summed standard deviations by the magnitude of their summed means."""
    total = sum(map(col, columns), lit(0.0))
    return try_divide(sum(map(stddev_samp, columns)), F.abs(avg(total)))


def deviations(games: DataFrame) -> DataFrame:
    """Compute the variation in each player's fantasy score and main stats. Supports streaming."""
    stats = games.groupBy("player_name").agg(
        count("*").alias("n_games"),
        coefficient_of_variation("fantasy").alias("fantasy_dev"),
        pooled_coefficient_of_variation("pts", "trb", "ast").alias("stats_dev"),
    )
    return stats.filter(col("n_games") >= MIN_GAMES)


def compute_roster_deviations(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the deviations for each roster row whose player has at least ``MIN_GAMES`` games."""
    roster_stats = join_to_rosters(rosters, deviations(games))
    return roster_stats.select("roster_id", "player", "fantasy_dev", "stats_dev")


def summarize_seasons(games: DataFrame) -> DataFrame:
    """Aggregate game count, last team, averages, shooting and variation by player and season."""
    return games.groupBy("player_name", "season").agg(
        count("*").alias("n_games"),
        max_by("team", struct(*GAME_ORDER)).alias("last_team"),
        avg(real_minutes(col("mp"))).alias("minutes_mean"),
        *(avg(name).alias(f"{name}_mean") for name in ("pts", "trb", "ast", "fantasy")),
        try_divide(F.sum("fg"), F.sum("fga")).alias("fg_rate"),
        coefficient_of_variation("fantasy").alias("fantasy_dev"),
    )


def compute_fantasy_quantiles(games: DataFrame) -> DataFrame:
    """Estimate each player's fantasy score quantiles using sketches that merge map-side."""
    estimates = percentile_approx(
        "fantasy", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    stats = games.groupBy("player_name").agg(
        count("*").alias("n_games"),
        *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
    return stats.filter(col("n_games") >= MIN_GAMES)


def daily_leaders(games: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` players by fantasy score for each date, breaking ties by name."""
    max_scores = games.groupBy("game_date", "player_name").agg(
        F.max("fantasy").alias("fantasy")
    )
    leaders = top_k(
        max_scores, ["game_date"], [desc("fantasy"), "player_name"], k, "place"
    )
    return leaders.select("game_date", "place", "player_name", "fantasy")


def compute_situational_splits(games: DataFrame) -> DataFrame:
    """Compute each player's averages, split by home/away and back-to-back status.

    Games are pre-aggregated by date, so the window holds at most two rows per calendar day.
    """
    daily_totals = games.groupBy(
        "player_name", "game_date", expr("team = home AS at_home")
    ).agg(count("*").alias("n"), *(F.sum(name).alias(name) for name in MEASURES))
    date_window = Window.partitionBy("player_name").orderBy(unix_date("game_date"))
    is_back_to_back = count("*").over(date_window.rangeBetween(-1, -1)) > 0
    return (
        daily_totals.withColumn("back_to_back", is_back_to_back)
        .groupBy("player_name", "at_home", "back_to_back")
        .agg(
            F.sum("n").alias("n_games"),
            *((F.sum(name) / F.sum("n")).alias(f"{name}_mean") for name in MEASURES),
        )
    )
