"""Injury reports: the current list, capture history and player availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, to_date, to_json

from rimcast.functions import cells
from rimcast.functions.names import plain_spelling
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import last_row_per_key
from rimcast.plans.rosters import extract_team_table

# Deduplication key: captured rows that match on these columns are the same report.
REPORT_COLUMNS = ("team_code", "player", "update_text", "description")


def _with_update_date(reports: DataFrame) -> DataFrame:
    return reports.withColumn("update_date", cells.short_date(col("update_text")))


def _split_description(reports: DataFrame) -> DataFrame:
    """Split a description such as "Out (Knee) - back in May" at its first dash."""
    description = col("description")
    return reports.withColumns(
        {
            "injury_type": cells.before_dash(description),
            "details": cells.after_dash(description),
        }
    )


def build_injury_report(audited_team_pages: DataFrame) -> DataFrame:
    """Extract injuries from team pages, keeping the last row per ``details`` across all teams."""
    reports = _split_description(
        _with_update_date(extract_team_table(audited_team_pages, "injuries"))
    ).drop("description")
    deduplicated = last_row_per_key(
        reports, ["details"], ["file_name", "page_id", "place"]
    )
    return deduplicated.withColumnRenamed("team", "team_code").select(
        "player", "team_name", "update_date", "team_code", "injury_type", "details"
    )


def aggregate_captures(captures: DataFrame) -> DataFrame:
    """Return one row per distinct report, with its first and last seen dates and capture count.

    ``report_key`` is a hash of the report, which keeps long descriptions and nulls out of joins.
    """
    capture_date = to_date("received_at")
    return _combine_capture_stats(
        captures.select(
            sha2(to_json(struct(*REPORT_COLUMNS)), 256).alias("report_key"),
            *REPORT_COLUMNS,
            "report_id",
            capture_date.alias("first_seen"),
            capture_date.alias("last_seen"),
            lit(1).alias("n_captures"),
        )
    )


def merge_capture_stats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` capture stats, merged with any existing stats for the same report."""
    return _combine_capture_stats(
        existing.join(incoming, "report_key", "left_semi").unionByName(incoming)
    )


def _combine_capture_stats(capture_stats: DataFrame) -> DataFrame:
    return capture_stats.groupBy("report_key", *REPORT_COLUMNS).agg(
        F.min("report_id").alias("report_id"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_captures").alias("n_captures"),
    )


def history(capture_stats: DataFrame) -> DataFrame:
    """Build the injury history from capture stats by parsing dates and splitting descriptions."""
    return _split_description(_with_update_date(capture_stats)).select(
        "report_id",
        "team_code",
        "player",
        "update_date",
        "injury_type",
        "details",
        "first_seen",
        "last_seen",
        "n_captures",
    )


def get_latest_reports(captures: DataFrame) -> DataFrame:
    """Return each player's latest report by update date, not arrival time. Supports streaming."""
    valid = _with_update_date(captures).filter(
        "player IS NOT NULL AND update_date IS NOT NULL"
    )
    # Make the join key non-nullable so that a join does not normalize it again for a null check.
    player = coalesce(plain_spelling("player"), lit("")).alias("player")
    reports = valid.select(
        "team_code", player, "report_id", "update_date", "description"
    )
    latest = last_row_per_key(
        reports, ["team_code", "player"], ["update_date", "report_id"]
    )
    return _split_description(latest).drop("description")


def compute_availability(rosters: DataFrame, captures: DataFrame) -> DataFrame:
    """Join each roster row to its latest report, setting ``is_out`` if that starts with "Out"."""
    latest = get_latest_reports(captures).withColumnRenamed("team_code", "team")
    is_out = coalesce(col("injury_type").startswith("Out"), lit(False))
    return lookup_join(rosters, latest, ["team", "player"], "left").select(
        *rosters.columns, "update_date", "injury_type", is_out.alias("is_out")
    )
