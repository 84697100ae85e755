"""The game log: one typed and scored row per player and game played.

Box score rows come from saved pages or from the feed. Both are cleaned and scored here, so the
output is consistent across sources.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from rimcast.functions import cells
from rimcast.functions.names import plain_spelling
from rimcast.functions.scoring import select_by_home_away, fantasy_scores, season_of
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import top_k, with_consecutive_ids
from rimcast.operators.sequences import KeyedSequences
from rimcast.schemas import BOX_CELLS, GAME_LOG_SCHEMA, RATE_CELLS
from rimcast.sources.scratch import materialize

# Chronological order of a player's games. The row id breaks ties within a date.
GAME_ORDER = ("game_date", "row_id")
# The statistics used for projections and ratings.
MEASURES = ("fantasy", "pts", "trb", "ast")
# Sort order for assigning ids to new log rows. The remaining columns break ties.
LOG_ORDER = ("game_id", "team")


def has_name() -> Column:
    """Return whether ``player_name`` is non-empty after removing diacritics."""
    return col("player_name").rlike(r"\P{M}")


def clean_box_score_lines(lines: DataFrame) -> DataFrame:
    """Parse box score cells into typed columns, dropping rows without a name or minutes played.

    Unparseable counts become 0 and unparseable percentages become null.
    """
    typed_columns = {
        cell: (
            cells.number(col(cell))
            if cell in RATE_CELLS
            else coalesce(cells.integer(col(cell)), lit(0))
        )
        for cell in BOX_CELLS
        if cell != "mp"
    }
    with_minutes = lines.filter(has_name()).withColumn(
        "mp", cells.clock_minutes(col("mp"))
    )
    return filter_played_games(with_minutes).withColumns(
        {**typed_columns, "player_name": plain_spelling("player_name")}
    )


def build_scored_log(lines: DataFrame, season: int) -> DataFrame:
    """Build game log rows from cleaned lines that include their game's date, teams and scores."""
    derived_columns = {
        "opponent": select_by_home_away(if_away="home", if_home="away"),
        "season": season_of(col("game_date"), season),
        **fantasy_scores(),
    }
    return lines.withColumns(derived_columns).select(*GAME_LOG_SCHEMA.names)


def filter_played_games(games: DataFrame) -> DataFrame:
    """Keep the rows with non-null minutes played, which the models require."""
    return games.filter(col("mp").isNotNull())


def get_latest_game_date(games: DataFrame) -> Column:
    """Return the log's latest game date as a scalar subquery."""
    return games.select(F.max("game_date")).scalar()


def build_career_sequences(games: DataFrame) -> KeyedSequences:
    """Group games by player in chronological order."""
    return KeyedSequences(games, "player_name", GAME_ORDER)


def get_recent_games(games: DataFrame, k: int) -> DataFrame:
    """Return each player's last ``k`` games, with ``recency`` 1 for the most recent."""
    return top_k(
        games, ["player_name"], [desc(column) for column in GAME_ORDER], k, "recency"
    )


def assign_new_row_ids(existing_log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Assign ``new_rows`` consecutive ids after the maximum in ``existing_log``, or from 1 if empty."""
    max_row_id = existing_log.agg(F.max("row_id")).first()[0] or 0
    return with_consecutive_ids(new_rows, LOG_ORDER, "row_id", max_row_id + 1)


def consolidate_logs(
    existing_log: DataFrame, feed_log: DataFrame, pages_log: DataFrame
) -> DataFrame:
    """Merge the logs, taking all of a game's rows from the highest-priority ``source`` that has it.

    Pages take precedence over the feed, and the feed over the existing log. Existing rows keep
    their ids and new rows are numbered after them.
    """

    def exclude_games(df: DataFrame, excluded: DataFrame) -> DataFrame:
        game_ids = materialize(excluded.select("game_id").distinct())
        return lookup_join(df, game_ids, "game_id", "left_anti")

    new_rows = pages_log.withColumn("source", lit("pages")).unionByName(
        exclude_games(feed_log, pages_log).withColumn("source", lit("feed"))
    )
    return assign_new_row_ids(existing_log, new_rows).unionByName(
        exclude_games(existing_log, new_rows).withColumn("source", lit("log"))
    )
