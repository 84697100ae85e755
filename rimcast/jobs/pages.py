"""Jobs that build tables from saved pages.

Pages can be read from a table or a directory of files. Invalid pages never fail a job; they are
quarantined with a rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession

from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.operators.joins import with_membership_flag
from rimcast.operators.ranking import with_ordered_ids
from rimcast.plans import game_pages, injuries, rosters, schedules
from rimcast.plans.game_log import LOG_ORDER
from rimcast.session import small_batches
from rimcast.sources.inputs import Inputs, spread
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


def _store(
    warehouse: Warehouse, name: str, rows: DataFrame, source: str, audited: DataFrame
) -> DataFrame:
    """Overwrite a table together with the quarantine table for its source pages."""
    outputs = {
        name: rows,
        f"quarantine/{source}": game_pages.get_rejected_pages(audited),
    }
    return warehouse.replace_together(outputs)[name]


def _audit_game_pages(inputs: Inputs) -> DataFrame:
    pages = inputs.table("game_pages")
    return game_pages.audit_game_pages(
        with_membership_flag(spread(pages), game_pages.repeats(pages), "is_repeat")
    )


def game_page_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write whether each saved game page is valid for the game log, or why it was rejected."""
    audited = _audit_game_pages(Inputs(spark, data_dir))
    with small_batches(spark):
        audited = materialize(audited.drop("away_rows", "home_rows"))
    statuses = audited.select("page_id", "file_name", "status")
    return _store(
        Warehouse(spark, output_dir), "game_page_audit", statuses, "game_pages", audited
    )


def build_game_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    footer_rows: int = game_pages.FOOTER_ROWS,
) -> DataFrame:
    """Rebuild the game log, with fantasy scores, from the first valid fetch of each game page.

    The result is written to ``player_games`` with row IDs in game order for downstream jobs.
    """
    warehouse = Warehouse(spark, output_dir)
    with small_batches(spark):
        audited = materialize(_audit_game_pages(Inputs(spark, data_dir)))
    game_log = game_pages.game_log(audited, season, footer_rows)
    log_with_ids = with_ordered_ids(game_log, LOG_ORDER, "row_id", distinct=True)
    return _store(warehouse, "player_games", log_with_ids, "game_pages", audited).drop(
        "row_id"
    )


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cells from every game page table with an ID, including those the game log omits."""
    return game_pages.extract_table_rows(Inputs(spark, data_dir).spread("game_pages"))


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild a season's ``calendar`` of played and upcoming games from its schedule pages.

    Use ``season_backfill`` to store multiple seasons.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    audited = materialize(schedules.audit(inputs.spread("schedule_pages"), season))
    return _store(
        warehouse, "calendar", schedules.calendar(audited), "schedule_pages", audited
    )


def build_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the roster from the team pages, using metric units and the game log's player names.

    The result is written to ``rosters`` with IDs in team order for downstream jobs.
    """
    inputs = Inputs(spark, data_dir)
    audited = materialize(rosters.audit_team_pages(inputs.table("team_pages")))
    return _write_roster(audited, inputs, Warehouse(spark, output_dir))


def build_injuries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild ``injuries`` from the team pages, with descriptions split into type and details."""
    audited = rosters.audit_team_pages(Inputs(spark, data_dir).table("team_pages"))
    return _write_injuries(audited, Warehouse(spark, output_dir))


def store_team_tables(inputs: Inputs, warehouse: Warehouse) -> None:
    """Write the ``build_roster`` and ``build_injuries`` outputs, reading the team pages once."""
    audited = materialize(rosters.audit_team_pages(inputs.table("team_pages")))
    _write_roster(audited, inputs, warehouse)
    _write_injuries(audited, warehouse)


def _write_roster(
    audited: DataFrame, inputs: Inputs, warehouse: Warehouse
) -> DataFrame:
    roster = rosters.roster(audited, inputs.table("name_aliases"))
    roster_with_ids = with_ordered_ids(roster, ["team", "pos"], "roster_id")
    return _store(warehouse, "rosters", roster_with_ids, "team_pages", audited).drop(
        "roster_id"
    )


def _write_injuries(audited: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.table("injuries").replace(injuries.build_injury_report(audited))
