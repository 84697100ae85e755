"""Jobs that build the dashboard's tables and CSV exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from rimcast.jobs import pages
from rimcast.plans import backtest, defence, player_stats, projections
from rimcast.plans.game_log import MEASURES
from rimcast.plans.headings import HEADINGS, apply_headings
from rimcast.session import run_concurrently
from rimcast.sources.inputs import Inputs, spread
from rimcast.sources.scratch import materialize
from rimcast.sources.sheets import CsvExport
from rimcast.sources.tables import Warehouse

KPI_TABLES = (
    "player_deviations",
    "fantasy_projections",
    "stat_projections",
    "team_impact",
)


def kpi_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the four dashboard tables together and return their control totals.

    No table is replaced until all four are computed. All projection models share one pass over
    the game log. The totals are each metric's row count, non-null count and sum of absolute values.
    """
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    tables = _write_kpi_tables(games, rosters, Warehouse(spark, output_dir))
    return reduce(
        DataFrame.union,
        (_compute_control_totals(name, rows) for name, rows in tables.items()),
    )


def _write_kpi_tables(
    games: DataFrame, rosters: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    projections_df = materialize(
        projections.compute_player_projections(games, MEASURES)
    )
    return warehouse.replace_together(
        {
            "player_deviations": player_stats.compute_roster_deviations(games, rosters),
            "fantasy_projections": projections.build_fantasy_table(
                projections_df, rosters
            ),
            "stat_projections": projections.build_stats_table(projections_df, rosters),
            "team_impact": defence.impact(games, rosters),
        }
    )


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    totals = (
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count(column).alias("n_values"),
            coalesce(F.sum(F.abs(column)), lit(0.0)).alias("abs_total"),
        )
        for column, dtype in rows.dtypes
        if dtype == "double"
    )
    return rows.agg(array(*totals).alias("totals")).select(inline("totals"))


def game_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the game log's CSV export and return the rows read back from it."""
    csv_export = CsvExport(
        spark, Warehouse(spark, output_dir).path("sheets/player_games")
    )
    exported_df = csv_export.replace(Inputs(spark, data_dir).spread("player_games"))
    return exported_df.withColumn("row_id", col("row_id").cast("long"))


def dashboard_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all dashboard tables to CSV with display headers and return an export summary.

    The calendar, roster, injuries and evaluation log are read from the output directory, or built
    if missing. If it has no game log, the input game log is used. KPIs are recomputed from that
    game log and roster, so the exports are always consistent with each other.
    """
    warehouse = Warehouse(spark, output_dir)
    builders = {
        "calendar": pages.build_calendar,
        "rosters": pages.build_roster,
        "injuries": pages.build_injuries,
    }
    pending_jobs = [
        job for name, job in builders.items() if not warehouse.table(name).exists()
    ]
    run_concurrently(
        spark, *(partial(job, spark, data_dir, warehouse.root) for job in pending_jobs)
    )
    has_game_log = warehouse.table("player_games").exists()
    games = Inputs(spark, warehouse.root if has_game_log else data_dir).table(
        "player_games"
    )
    rosters = warehouse.table("rosters").read()
    evaluations = warehouse.table("evaluation_log")

    def ensure_evaluation_log() -> None:
        if not evaluations.exists():
            evaluations.append(
                backtest.Replay(games, [backtest.last_date(games)]).scores(rosters)
            )

    run_concurrently(
        spark,
        ensure_evaluation_log,
        partial(_write_kpi_tables, games, rosters, warehouse),
    )

    def export(name: str) -> DataFrame:
        rows = spread(games) if name == "player_games" else warehouse.table(name).read()
        csv_export = CsvExport(spark, warehouse.path(f"sheets/dashboard/{name}"))
        exported_df = csv_export.replace(apply_headings(rows, name))
        return exported_df.agg(
            lit(name).alias("sheet"),
            count("*").alias("n_rows"),
            lit(",".join(exported_df.columns)).alias("headings"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(export, n) for n in HEADINGS)),
    )
