"""Jobs that compute team standings and defensive ratings."""

from pyspark.sql import DataFrame, SparkSession

from rimcast.plans import defence, standings
from rimcast.sources.inputs import Inputs
from rimcast.sources.tables import Warehouse


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record: wins, losses, points for and against, and recent form."""
    return standings.compute_standings(Inputs(spark, data_dir).table("player_games"))


def team_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write what each team concedes to guards, forwards and centers relative to other teams."""
    inputs = Inputs(spark, data_dir)
    ratings = defence.impact(inputs.table("player_games"), inputs.table("rosters"))
    return Warehouse(spark, output_dir).table("team_impact").replace(ratings)


def recent_team_impact(
    spark: SparkSession, data_dir: str, *, rows_per_date: int = defence.ROWS_PER_DATE
) -> DataFrame:
    """Rate defences by position from the last game log rows of each date, as the backtest does."""
    inputs = Inputs(spark, data_dir)
    games = defence.get_last_rows_per_date(inputs.table("player_games"), rows_per_date)
    return defence.impact(games, inputs.table("rosters"))


def team_impact_last_12(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's current defence by position, using its last twelve games."""
    inputs = Inputs(spark, data_dir)
    games = defence.get_last_games_per_opponent(
        inputs.table("player_games"), defence.CURRENT_GAMES
    )
    return defence.impact(games, inputs.table("rosters"))


def league_relative_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer leagues from matchups and rate each defence relative to its own league."""
    inputs = Inputs(spark, data_dir)
    return defence.compute_league_relative_ratings(
        inputs.table("player_games"), inputs.table("rosters")
    )


def opponent_adjusted_impact(
    spark: SparkSession, data_dir: str, *, passes: int = defence.ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Rate each defence in fantasy points, adjusted for the strength of opposing players."""
    return defence.estimate_opponent_effects(
        Inputs(spark, data_dir).table("player_games"), passes
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players used in the ratings, by team, season and overall."""
    return defence.compute_sample_sizes(Inputs(spark, data_dir).table("player_games"))
