"""Backtest jobs and the evaluation log that tracks their error over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rimcast.functions.scoring import PICKS_PER_DATE
from rimcast.operators.ranking import last_row_per_key
from rimcast.plans import backtest, form
from rimcast.plans.game_log import filter_played_games
from rimcast.sources.inputs import Inputs, spread
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse


def _replay_latest_date(inputs: Inputs) -> backtest.Replay:
    games = inputs.table("player_games")
    return backtest.Replay(games, [backtest.last_date(games)])


def backtest_mae(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str = ""
) -> DataFrame:
    """Backtest the fantasy projection on the latest game date and log its mean absolute error.

    Each call appends a row to ``evaluation_log``. The append is idempotent for a given ``run_id``.
    """
    inputs = Inputs(spark, data_dir)
    rosters = inputs.table("rosters")
    eval_log = Warehouse(spark, output_dir).table("evaluation_log")
    return eval_log.append(_replay_latest_date(inputs).scores(rosters), tag=run_id)


def backtest_player_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest backtest per player: inputs, projection, actual score and exclusions."""
    inputs = Inputs(spark, data_dir)
    return (
        _replay_latest_date(inputs)
        .player_errors(inputs.table("rosters"))
        .drop("eval_date")
    )


def backtest_stats_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the points, rebounds and assists projections on the latest game date."""
    inputs = Inputs(spark, data_dir)
    return _replay_latest_date(inputs).stat_scores(inputs.table("rosters"))


def evaluation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the evaluation log with a backtest as of each month end.

    Dates that are already logged are skipped. If the daily backtest logged a date more than once,
    the entry that scored the most players is returned.
    """
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    eval_log = Warehouse(spark, output_dir).table("evaluation_log")
    month_ends = backtest.get_month_end_dates(games)
    is_month_end = col("eval_date").isin(month_ends)
    logged = []
    if eval_log.exists():
        logged = (
            eval_log.read()
            .filter(is_month_end)
            .select("eval_date")
            .distinct()
            .collect()
        )
    missing = sorted(set(month_ends) - {row.eval_date for row in logged})
    if missing or not eval_log.exists():
        eval_log.append(
            backtest.Replay(games, missing or [None])
            .scores(rosters)
            .filter(is_month_end)
        )
    return last_row_per_key(
        eval_log.read().filter(is_month_end), ["eval_date"], ["n_scored", "mae"]
    )


def backtest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare simple averages and both blend formulas as predictors of every game in the log."""
    return form.evaluate_baselines(Inputs(spark, data_dir).table("player_games"))


def backtest_top_picks(
    spark: SparkSession, data_dir: str, *, picks_per_date: int = PICKS_PER_DATE
) -> DataFrame:
    """Pick players by blended form on each past date and count how many were top performers."""
    return form.evaluate_picks(
        Inputs(spark, data_dir).table("player_games"), picks_per_date
    )


def last_game_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's last game and prior history to separate tables for model evaluation."""
    games = Inputs(spark, data_dir).table("player_games")
    last_game_labels = materialize(backtest.label_last_games(games))
    history = filter_played_games(spread(games)).join(
        last_game_labels, "row_id", "left_anti"
    )
    written = Warehouse(spark, output_dir).replace_together(
        {
            "holdout/history": history.withColumn("role", lit("history")),
            "holdout/last_games": games.join(last_game_labels, "row_id"),
        }
    )
    return DataFrame.union(*written.values()).select(
        "row_id", "player_name", "game_date", "opponent", "fantasy", "role"
    )
