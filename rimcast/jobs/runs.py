"""Jobs made of other jobs. If one is stopped, starting it again resumes where it was."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.jobs import dashboard, downloads, evaluation, pages
from rimcast.plans.fetch_lists import BASE_URL
from rimcast.plans.rosters import join_to_rosters
from rimcast.session import run_concurrently, small_batches
from rimcast.sources.files import Location
from rimcast.sources.inputs import Inputs
from rimcast.sources.tables import Warehouse

logger = logging.getLogger(__name__)

_RUN_LOG_ENTRY_SQL = """
    SELECT :run_id AS run_id, :stage_no AS stage_no, :stage AS stage, :status AS status,
        CAST(:n_items AS BIGINT) AS n_items, CAST(:error AS STRING) AS error
"""


class _JobRun:
    """The unfinished run of a job in an output folder or, if there is none, the next one."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._warehouse = warehouse
        finished = Location(
            warehouse.spark, warehouse.path(f"runs/{job}-*/finished")
        ).matches()
        numbers = (
            int(path.split("/")[-2].removeprefix(f"{job}-")) for path in finished
        )
        self.id = f"{job}-{max(numbers, default=0) + 1}"

    def _marker(self, name: str) -> Location:
        return Location(
            self._warehouse.spark, self._warehouse.path(f"runs/{self.id}/{name}")
        )

    def stage(
        self, job: Callable[..., object], *arguments, **options
    ) -> Callable[[], None]:
        """An action that runs a job, unless this run has done so before."""

        def once() -> None:
            done = self._marker(job.__name__)
            if not done.exists():
                job(*arguments, **options)
                done.touch()

        return once

    def finish(self) -> None:
        self._marker("finished").touch()


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Rebuild every table from the saved pages, and return each listed player's main figures.

    The game log, calendar, roster and injuries are built first. The dashboard tables and the
    backtest then run on the new game log and roster.
    """
    warehouse = Warehouse(spark, output_dir)
    run = _JobRun(warehouse, "full_refresh")
    root = warehouse.root
    with small_batches(spark):
        run_concurrently(
            spark,
            run.stage(pages.build_game_log, spark, data_dir, root, season=season),
            run.stage(pages.build_calendar, spark, data_dir, root, season=season),
            run.stage(pages.store_team_tables, Inputs(spark, data_dir), warehouse),
        )
        run_concurrently(
            spark,
            run.stage(dashboard.kpi_refresh, spark, root, root),
            run.stage(evaluation.backtest_mae, spark, root, root, run_id=run.id),
        )
    figures = _build_player_metrics(warehouse)
    run.finish()
    return figures


def _build_player_metrics(warehouse: Warehouse) -> DataFrame:
    games, rosters, deviations, projections = (
        warehouse.table(name).read()
        for name in (
            "player_games",
            "rosters",
            "player_deviations",
            "fantasy_projections",
        )
    )
    counts = games.groupBy("player_name").agg(count("*").alias("n_games"))
    return (
        join_to_rosters(rosters, counts, "left")
        .select("roster_id", "team", "player", "pos", "n_games")
        .fillna({"n_games": 0})
        .join(deviations.drop("player"), "roster_id", "left")
        .join(projections.drop("player"), "roster_id", "left")
        .drop("roster_id")
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Plan the day's downloads and backtest the model, and return how each stage went.

    A stage that fails is recorded in ``run_log`` with its error, and the later ones still run.
    ``n_items`` is the length of a fetch list, or the number of players that the backtest scored.
    """
    warehouse = Warehouse(spark, output_dir)
    run = _JobRun(warehouse, "daily_run")
    run_log = warehouse.table("run_log")

    def listed(job: Callable[..., DataFrame]) -> int:
        return job(
            spark, data_dir, warehouse.root, season=season, base_url=base_url
        ).count()

    def scored() -> int:
        logged = evaluation.backtest_mae(spark, data_dir, warehouse.root, run_id=run.id)
        return logged.first().n_scored

    stages = {
        "schedule_fetch_list": partial(listed, downloads.schedule_fetch_list),
        "game_fetch_list": partial(listed, downloads.game_fetch_list),
        "backtest_mae": scored,
    }
    for stage_no, (stage, work) in enumerate(stages.items(), start=1):
        tag = f"{run.id}-{stage}"
        if not run_log.tagged(tag):
            entry = {"run_id": run.id, "stage_no": stage_no, "stage": stage}
            run_log.append(
                spark.sql(_RUN_LOG_ENTRY_SQL, entry | _try_run_stage(stage, work)), tag
            )
    entries = run_log.read().filter(col("run_id") == run.id)
    run.finish()
    return entries.select("stage_no", "stage", "status", "n_items")


def _try_run_stage(stage: str, work: Callable[[], int]) -> dict[str, object]:
    try:
        return {"status": "ok", "n_items": work(), "error": None}
    except Exception as error:
        logger.exception("Stage %s failed.", stage)
        return {
            "status": "failed",
            "n_items": None,
            "error": f"{type(error).__name__}: {error}",
        }
