"""Jobs that update stored tables incrementally.

Each merge creates its table on the first run and writes only changes on later runs. All of these
jobs are idempotent: rerunning one with the same input leaves its table unchanged.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    to_date,
    when,
    xxhash64,
)

from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.jobs.feed import feed_game_log
from rimcast.jobs.pages import build_game_log
from rimcast.operators.joins import lookup_join, with_bloom_filter_flag
from rimcast.plans import injuries, projections, rosters
from rimcast.plans.game_log import consolidate_logs, assign_new_row_ids
from rimcast.session import run_concurrently
from rimcast.sources.files import Location
from rimcast.sources.inputs import Inputs
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


def game_log_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Upsert the feed's games into a stored copy of the game log and return the full log.

    A game in the feed replaces all existing rows for that game. Feed rows get IDs in game order,
    starting after the highest ID in the input log and in rows retained from earlier merges.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    log_table = warehouse.table("merged_game_log")

    def initialize_log() -> None:
        if not log_table.exists():
            log_table.replace(inputs.spread("player_games"))

    clean_feed = partial(feed_game_log, spark, data_dir, warehouse.root, season=season)
    _, batch = run_concurrently(spark, initialize_log, clean_feed)
    input_ids = inputs.table("player_games").select("row_id")
    is_input_row = col("row_id") <= input_ids.select(F.max("row_id")).scalar()
    previously_merged = log_table.read().filter(~coalesce(is_input_row, lit(False)))
    retained_ids = lookup_join(previously_merged, batch, "game_id", "left_anti").select(
        "row_id"
    )
    log_table.upsert(assign_new_row_ids(input_ids.union(retained_ids), batch))
    return log_table.read()


def consolidated_game_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Combine the stored log, the feed and the saved pages into one log, deduplicated by game.

    The result is written to ``player_games`` with an ID on every row, so the models can run on all
    available data. ``source`` records where each game came from: "pages", "feed" or "log".
    """
    warehouse = Warehouse(spark, output_dir)
    ingest_jobs = (
        partial(job, spark, data_dir, warehouse.path("routes"), season=season)
        for job in (feed_game_log, build_game_log)
    )
    feed_log, pages_log = run_concurrently(spark, *ingest_jobs)
    game_log = consolidate_logs(
        Inputs(spark, data_dir).spread("player_games"), feed_log, pages_log
    )
    return warehouse.table("player_games").replace(game_log)


def roster_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the team pages into the player list and report added, removed and changed players."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    players = warehouse.table("player_list")
    if not players.exists():
        players.replace(
            rosters.get_first_positions(inputs.table("rosters"), "team", "player")
        )
    incoming = rosters.roster(
        rosters.audit_team_pages(inputs.table("team_pages")),
        inputs.table("name_aliases"),
    )
    changes = rosters.diff_rosters(players.read(), materialize(incoming))
    changes = warehouse.table("roster_changes").replace(changes)
    updates = changes.selectExpr("team", "player", "new_pos AS pos", "change")
    players.upsert(
        updates.filter("change IN ('added', 'changed')").drop("change"),
        clear=updates.filter("change = 'removed'"),
    )
    return changes


def injury_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backfill_before: date = date(2023, 12, 1),
) -> DataFrame:
    """Merge captured injury tables into a history table with one row per report.

    Each capture is identified by ``report_id`` and counted once, so input batches may grow, overlap
    or repeat. The first run starts by backfilling captures received before ``backfill_before``.
    """
    captures = Inputs(spark, data_dir).table("injury_reports")
    warehouse = Warehouse(spark, output_dir)
    staging = warehouse.table("injury_captures")
    history = warehouse.table("injury_history")
    if not staging.exists():
        staging.append(captures.filter(to_date("received_at") < backfill_before))
    staging.append(captures.join(staging.read(), "report_id", "left_anti"))

    # Loads are committed before merging, so this also recovers any an interrupted run left unmerged.
    for commit in staging.commits():
        merged_marker = Location(spark, f"{commit.folder}/_MERGED")
        if not merged_marker.exists():
            capture_stats = injuries.aggregate_captures(staging.scan([commit]))
            if history.exists():
                capture_stats = injuries.merge_capture_stats(
                    history.read(), capture_stats
                )
            history.upsert(capture_stats, tag=f"load-{commit.number}")
            merged_marker.touch()
    return injuries.history(history.read())


def projections_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit only the roster rows whose stored fantasy projections are stale.

    Each projection is stored with a count and checksum of its games to detect new, late-arriving,
    corrected and deleted games, as well as roster changes. A new table is initialised from the
    games before the log's latest date. ``action`` records whether the last run that made changes
    "inserted", "updated" or "kept" a row.
    """
    inputs = Inputs(spark, data_dir)
    game_log = inputs.table("player_games")
    games = projections.select_model_inputs(game_log)
    roster = inputs.table("rosters").select("roster_id", "player")
    table = Warehouse(spark, output_dir).table("incremental_projections")

    def compute_checksums(input_games: DataFrame) -> DataFrame:
        checksum = bit_xor(xxhash64(*games.columns)).alias("checksum")
        summary = struct(count("*").alias("n"), checksum).alias("games")
        return rosters.join_to_rosters(
            roster, input_games.groupBy("player_name").agg(summary)
        )

    def fit_projections(roster_rows: DataFrame, input_games: DataFrame) -> DataFrame:
        projected = projections.compute_player_projections(
            input_games, ["fantasy"]
        ).selectExpr(
            "player_name", "fantasy_full AS proj_full", "fantasy_last10 AS proj_last10"
        )
        return rosters.join_to_rosters(roster_rows, projected).withColumn(
            "run", lit(len(table.commits()))
        )

    if not table.exists():
        history = games.filter(
            col("game_date") < lit(game_log.agg(F.max("game_date")).first()[0])
        )
        table.replace(
            fit_projections(
                compute_checksums(history).withColumn("action", lit("kept")), history
            )
        )

    stored_checksums = table.read().select(
        "roster_id", col("games").alias("fitted_games")
    )
    changes = materialize(
        compute_checksums(games)
        .join(stored_checksums, "roster_id", "full")
        .filter("games IS DISTINCT FROM fitted_games")
        .withColumn("action", expr("if(fitted_games IS NULL, 'inserted', 'updated')"))
        .drop("fitted_games")
    )
    stale_rows = changes.filter("games IS NOT NULL")
    stale_names = stale_rows.select(col("player").alias("player_name"))
    refit_games = with_bloom_filter_flag(
        games, stale_names, "player_name", "is_stale"
    ).filter("is_stale")
    table.upsert(
        fit_projections(stale_rows, refit_games), clear=changes.filter("games IS NULL")
    )

    current = table.read()
    is_latest_run = col("run") == current.select(F.max("run")).scalar()
    action = when(is_latest_run, col("action")).otherwise("kept").alias("action")
    return current.select("roster_id", "player", "proj_full", "proj_last10", action)
