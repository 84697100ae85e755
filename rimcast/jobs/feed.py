"""Jobs for the structured feeds: line scores, box score rows and injury reports."""

from pyspark.sql import DataFrame, SparkSession

from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.plans import feed, spellings
from rimcast.plans.game_log import clean_box_score_lines
from rimcast.sources.inputs import Inputs
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


def feed_game_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Write one row per game with its teams, scores, date and season.

    Rows are quarantined if their game is missing a team or date, or has conflicting rows.
    """
    line_scores = Inputs(spark, data_dir).table("line_scores")
    warehouse = Warehouse(spark, output_dir)
    results = warehouse.table("feed_game_results").replace(
        feed.get_valid_game_results(line_scores, season)
    )
    warehouse.quarantine("line_scores").replace(
        feed.find_rows_without_result(line_scores, results)
    )
    return results


def feed_game_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Write the feed's game log and quarantine box score rows with no matching game result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    box_lines = inputs.table("box_lines")
    results = materialize(
        feed.get_valid_game_results(inputs.table("line_scores"), season)
    )
    written = warehouse.replace_together(
        {
            "feed_game_log": feed.game_log(
                clean_box_score_lines(box_lines), results, season
            ),
            "quarantine/box_lines": feed.find_rows_without_result(box_lines, results),
        }
    )
    return written["feed_game_log"]


def player_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's games played and missed, by absence reason (not kept in the game log)."""
    return feed.count_absences(Inputs(spark, data_dir).table("box_lines"))


def _read_feed_names(inputs: Inputs) -> list[DataFrame]:
    name_columns = {"box_lines": "player_name", "injury_reports": "player"}
    return [
        inputs.table(table_name).select(column)
        for table_name, column in name_columns.items()
    ]


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each name spelling in the feeds, its unaccented form and how many share that form."""
    return spellings.with_unaccented_names(
        spellings.count_raw_names(*_read_feed_names(Inputs(spark, data_dir)))
    )


def transliterate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate every name in the feeds from any script to ASCII for matching.

    The international feeds (``native_names``) and both alias tables are optional inputs.
    Names whose ``method`` is "fallback" should be given a manual alias.
    """
    inputs = Inputs(spark, data_dir)
    native_names = inputs.optional("native_names").select("player_name")
    name_counts = spellings.count_raw_names(*_read_feed_names(inputs), native_names)
    return spellings.with_ascii_names(
        name_counts, *map(inputs.optional, ("native_aliases", "name_aliases"))
    )
