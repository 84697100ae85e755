"""Data quality checks for rows and games that would distort the models."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, expr, lit, when

from rimcast.functions.paths import last_path_segment, stem
from rimcast.functions.scoring import select_by_home_away
from rimcast.operators.ranking import find_duplicate_rows
from rimcast.plans.fetch_lists import extract_hrefs, get_saved_file_names

# Row-level validation rules, each mapped to the SQL predicate that identifies a violation.
ROW_RULES = {
    "no_minutes": "mp IS NULL",
    "points": "pts != 2L * fg + fg3 + ft",
    "rebounds": "trb != bigint(orb) + drb",
    "attempts": "fg > fga OR fg3 > fg3a OR ft > fta",
}


def find_rule_violations(games: DataFrame) -> DataFrame:
    """Return ``(row_id, rule)`` for each violation; "repeat" marks a duplicate player row."""
    failed_rules = array(
        *(when(expr(predicate), rule) for rule, predicate in ROW_RULES.items())
    )
    violations = games.select("row_id", explode(failed_rules).alias("rule")).dropna()
    duplicates = find_duplicate_rows(
        games, ["game_id", "team", "player_name"], "row_id"
    )
    return violations.union(duplicates.select("row_id", lit("repeat")))


def find_score_mismatches(games: DataFrame) -> DataFrame:
    """Return the game-team pairs whose player points do not sum to the final score."""
    totals = games.groupBy("game_id", "team").agg(
        count("*").alias("n_rows"),
        F.sum("pts").alias("player_pts"),
        F.max(select_by_home_away(if_away="away_score", if_home="home_score")).alias(
            "final_score"
        ),
    )
    return totals.withColumn("gap", col("player_pts") - col("final_score")).filter(
        "gap != 0"
    )


def coverage(
    schedule_pages: DataFrame,
    games: DataFrame,
    box_lines: DataFrame,
    game_pages: DataFrame,
) -> DataFrame:
    """Report which sources contain each box score linked from a schedule page."""
    href, name = col("href"), col("file_name")
    links = extract_hrefs(schedule_pages).filter(
        href.contains("boxscores") & href.endswith(".html")
    )
    ids_by_source = {
        "scheduled": links.select(stem(last_path_segment(href))),
        "in_log": games.select("game_id"),
        "in_feed": box_lines.select("game_id"),
        "in_pages": get_saved_file_names(game_pages)
        .filter(name.endswith(".html"))
        .select(stem(name)),
    }
    tagged = (
        ids.toDF("game_id").withColumn("place", lit(source))
        for source, ids in ids_by_source.items()
    )
    source_flags = (
        reduce(DataFrame.union, tagged)
        .groupBy("game_id")
        .agg(
            *(bool_or(col("place") == source).alias(source) for source in ids_by_source)
        )
    )
    is_missing = expr("NOT (in_log OR in_feed OR in_pages)")
    return (
        source_flags.filter("scheduled")
        .drop("scheduled")
        .withColumn("missing", is_missing)
    )
