"""Data quality and completeness reports for the stored data."""

from pyspark.sql import DataFrame, SparkSession

from rimcast.plans import quality, spellings
from rimcast.sources.inputs import Inputs
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


def game_log_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine game log rows that fail validation and list them with the rules they violate."""
    games = Inputs(spark, data_dir).table("player_games")
    violations = materialize(quality.find_rule_violations(games))
    quarantine = Warehouse(spark, output_dir).quarantine("player_games")
    invalid_rows = quarantine.replace(games.join(violations, "row_id"))
    return invalid_rows.select("row_id", "rule", "game_id", "player_name")


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team scores that differ from player totals, suggesting missing or duplicate rows."""
    return quality.find_score_mismatches(Inputs(spark, data_dir).table("player_games"))


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names dropped from metrics by roster and game log mismatches, and suggest fixes."""
    inputs = Inputs(spark, data_dir)
    return spellings.find_unmatched_names(
        inputs.table("player_games"), inputs.table("rosters")
    )


def schedule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source, if any, has the box score for each played game on the schedules."""
    table_names = ("schedule_pages", "player_games", "box_lines", "game_pages")
    return quality.coverage(*map(Inputs(spark, data_dir).table, table_names))
