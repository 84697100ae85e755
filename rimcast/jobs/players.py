"""Jobs that compute player performance metrics."""

from pyspark.sql import DataFrame, SparkSession

from rimcast.plans import form, player_stats, teammates
from rimcast.plans.game_log import get_recent_games
from rimcast.sources.inputs import Inputs
from rimcast.sources.tables import Warehouse


def player_deviations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the game-to-game variability of each rostered player's fantasy score and key stats."""
    inputs = Inputs(spark, data_dir)
    deviations = player_stats.compute_roster_deviations(
        inputs.table("player_games"), inputs.table("rosters")
    )
    return Warehouse(spark, output_dir).table("player_deviations").replace(deviations)


def player_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise player seasons: games, actual minutes, averages, shooting and fantasy variation."""
    return player_stats.summarize_seasons(Inputs(spark, data_dir).table("player_games"))


def approx_fantasy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's floor, typical and ceiling fantasy scores."""
    return player_stats.compute_fantasy_quantiles(
        Inputs(spark, data_dir).table("player_games")
    )


def last_ten_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ten most recent games, the window used for recent form."""
    output_cols = (
        "player_name recency row_id game_id game_date opponent mp pts trb ast fantasy"
    )
    # A task rarely reads more than ten games per player, so most rows are shuffled. Keeping the
    # columns with repeated values adjacent improves shuffle compression.
    shuffle_cols = (
        "row_id mp pts trb ast fantasy game_date game_id opponent player_name"
    )
    games = Inputs(spark, data_dir).table("player_games")
    return get_recent_games(games.select(shuffle_cols.split()), 10).select(
        output_cols.split()
    )


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling fantasy averages and recent variability after every game."""
    return form.compute_postgame_form(Inputs(spark, data_dir).table("player_games"))


def venue_and_rest_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player splits for home vs. away and rested vs. the second day of a back-to-back."""
    return player_stats.compute_situational_splits(
        Inputs(spark, data_dir).table("player_games")
    )


def teammate_absence_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's fantasy score with and without each teammate."""
    return teammates.compute_absence_effects(
        Inputs(spark, data_dir).table("player_games")
    )
