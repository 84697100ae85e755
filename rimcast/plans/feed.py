"""Transform the feed of extracted line scores and box score rows into game log rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, struct, when

from rimcast.functions import cells
from rimcast.functions.names import plain_spelling
from rimcast.functions.scoring import season_of
from rimcast.operators.joins import lookup_join
from rimcast.plans.game_log import has_name, build_scored_log

# Regex for each absence reason, matched against the text of the minutes cell.
ABSENCE_PATTERNS = {
    "n_did_not_play": r"\ADid Not Play\z",
    "n_did_not_dress": "Did Not Dress",
    "n_not_with_team": "Not With Team",
    "n_suspended": "Player Suspended",
}


def get_valid_game_results(line_scores: DataFrame, season: int) -> DataFrame:
    """Return one row per game that has a valid date and one distinct line score for each side."""
    line_score = struct("team", "total")
    away, home = (when(col("row_idx") == row_idx, line_score) for row_idx in (0, 1))
    games = line_scores.groupBy("game_id").agg(
        F.min(away).alias("away"),
        F.min(home).alias("home"),
        ((F.min(away) == F.max(away)) & (F.min(home) == F.max(home))).alias(
            "undisputed"
        ),
    )
    results = games.filter("undisputed").select(
        "game_id",
        col("away.team").alias("away"),
        col("home.team").alias("home"),
        col("away.total").alias("away_score"),
        col("home.total").alias("home_score"),
        cells.leading_date(col("game_id")).alias("game_date"),
    )
    return results.dropna().withColumn("season", season_of(col("game_date"), season))


def find_rows_without_result(feed_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Return the feed rows that have no valid game result, with a rejection ``reason``."""
    has_invalid_date = cells.leading_date(col("game_id")).isNull()
    reason = when(has_invalid_date, "bad_date").otherwise("no_sound_line_score")
    return lookup_join(feed_rows, results, "game_id", "left_anti").withColumn(
        "reason", reason
    )


def game_log(clean_lines: DataFrame, results: DataFrame, season: int) -> DataFrame:
    """Join cleaned box score lines to their game results and return deduplicated game log rows."""
    return build_scored_log(
        lookup_join(clean_lines, results, "game_id"), season
    ).distinct()


def count_absences(box_lines: DataFrame) -> DataFrame:
    """Count the games listed, played and missed for each reason, per team and player."""
    mp = col("mp")
    outcomes = {
        "n_played": cells.clock_minutes(mp).isNotNull(),
        **{name: mp.rlike(pattern) for name, pattern in ABSENCE_PATTERNS.items()},
    }
    games = (
        box_lines.filter(has_name())
        .withColumn("player", plain_spelling("player_name"))
        .groupBy("team", "player", "game_id")
        .agg(*(bool_or(outcome).alias(name) for name, outcome in outcomes.items()))
    )
    return games.groupBy("team", "player").agg(
        count("*").alias("n_listed"), *(count_if(name).alias(name) for name in outcomes)
    )
