"""Streaming jobs that update player and team metrics as game log rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from rimcast.plans import defence, player_stats, projections
from rimcast.plans.game_log import (
    GAME_ORDER,
    MEASURES,
    filter_played_games,
    get_recent_games,
)
from rimcast.sources.tables import Table
from rimcast.streaming.runner import LiveTable

# Number of hash buckets for per-player state. Each batch reads only its players' buckets.
NAME_BUCKETS = 32


def _union_with_stored_rows(batch: DataFrame, table: Table) -> DataFrame:
    """Union the batch with the table's existing rows for the same keys."""
    if not table.exists():
        return batch
    return batch.unionByName(table.read(only=batch).select(*batch.columns))


def stream_deviations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update player deviation metrics. State is a few running sums per player."""
    live = LiveTable(spark, data_dir, output_dir, "deviations", ["player_games"])
    games = live.source("player_games", "player_name", *MEASURES)
    return live.write_changes(player_stats.deviations(games))


def stream_team_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update defence ratings by position, using the static roster table.

    State holds the totals conceded by each team to each position. Every rating depends on all
    teams, so each batch recomputes the whole table from those totals.
    """
    live = LiveTable(
        spark, data_dir, output_dir, "team_impact", ["player_games"], ["rosters"]
    )
    rosters = live.inputs.table("rosters")
    totals = live.state("totals")

    def process_batch(batch: DataFrame, tag: str) -> None:
        conceded = defence.conceded(batch, rosters)
        if totals.exists():
            conceded = defence.merge_conceded_totals(
                conceded.unionByName(totals.read())
            )
        live.table.replace(defence.compute_ratings(totals.replace(conceded, tag)), tag)

    stream = live.source("player_games", "player_name", "opponent", "mp", *MEASURES)
    return live.run(stream, process_batch)


def stream_recent_projections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update points projections fitted on each player's last ten games.

    State holds those ten games. Only the players in a batch are refitted.
    """
    live = LiveTable(
        spark, data_dir, output_dir, "recent_projections", ["player_games"]
    )
    state = live.state(
        "last_games", ["player_name"], pmod(F.hash("player_name"), NAME_BUCKETS)
    )
    columns = ("player_name", *GAME_ORDER, "fantasy", *projections.POINTS_MODEL.columns)

    def process_batch(batch: DataFrame, tag: str) -> None:
        recent_games = state.upsert(
            get_recent_games(_union_with_stored_rows(batch, state), 10), tag
        )
        live.table.upsert(projections.project_recent_points(recent_games), tag)

    return live.run(
        filter_played_games(live.source("player_games", *columns)), process_batch
    )


def stream_daily_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each date's top ten actual fantasy scores, to compare with the picks.

    A player's best score for a date never decreases, so the stored leaders are sufficient state.
    """
    live = LiveTable(spark, data_dir, output_dir, "daily_leaders", ["player_games"])

    def process_batch(batch: DataFrame, tag: str) -> None:
        live.table.upsert(
            player_stats.daily_leaders(_union_with_stored_rows(batch, live.table), 10),
            tag,
        )

    return live.run(
        live.source("player_games", "game_date", "player_name", "fantasy"),
        process_batch,
    )
