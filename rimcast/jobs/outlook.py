"""Jobs for upcoming games, player availability and recommended picks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rimcast.functions.scoring import CURRENT_SEASON, PICKS_PER_DATE
from rimcast.plans import defence, injuries, picks, projections, schedules, teammates
from rimcast.plans.game_log import MEASURES
from rimcast.sources.inputs import Inputs


def _get_upcoming_games(inputs: Inputs, games: DataFrame, season: int) -> DataFrame:
    calendar = schedules.calendar(
        schedules.audit(inputs.spread("schedule_pages"), season)
    )
    return schedules.get_upcoming_games(calendar, inputs.table("teams"), games)


def team_next_games(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """List and number each team's scheduled games after the latest date in the game log."""
    inputs = Inputs(spark, data_dir)
    return schedules.number_fixtures(
        _get_upcoming_games(inputs, inputs.table("player_games"), season)
    )


def schedule_strength(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Rate each team's upcoming schedule for guards, forwards and centers to help plan picks."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    ratings = defence.impact(games, inputs.table("rosters"))
    return picks.compute_schedule_strength(
        _get_upcoming_games(inputs, games, season), ratings
    )


def roster_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the roster to each player's latest injury report to flag unavailable players."""
    inputs = Inputs(spark, data_dir)
    availability = injuries.compute_availability(
        inputs.table("rosters"), inputs.table("injury_reports")
    )
    return availability.drop("pos")


def injury_beneficiaries(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    min_games: int = 2,
) -> DataFrame:
    """Find available players who scored more this season without a teammate who is now out."""
    inputs = Inputs(spark, data_dir)
    availability = injuries.compute_availability(
        inputs.table("rosters"), inputs.table("injury_reports")
    )
    games = inputs.table("player_games").filter(col("season") == season)
    return teammates.find_absence_beneficiaries(games, availability, min_games)


def next_game_projections(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON
) -> DataFrame:
    """Adjust each rostered player's blended projections for the next opponent's defence."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    return picks.project_next_games(
        projections.blend_projections(games, rosters, MEASURES),
        _get_upcoming_games(inputs, games, season),
        defence.impact(games, rosters),
    )


def daily_top_picks(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    picks_per_date: int = PICKS_PER_DATE,
) -> DataFrame:
    """Select the available players with the highest fantasy projections on each upcoming date."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    available = injuries.compute_availability(
        rosters, inputs.table("injury_reports")
    ).filter("NOT is_out")
    return picks.select_top_picks(
        projections.blend_projections(games, available, ["fantasy"]),
        _get_upcoming_games(inputs, games, season),
        defence.impact(games, rosters),
        picks_per_date,
    )
