"""Jobs that fit, inspect and apply the projection models."""

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from rimcast.plans import forecast, form, points_models, projections
from rimcast.plans.game_log import MEASURES
from rimcast.sources.inputs import Inputs
from rimcast.sources.tables import VersionedStore, Warehouse


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projection models' reproducible random train/holdout split for each player."""
    split = points_models.split_train_holdout(
        Inputs(spark, data_dir).table("player_games")
    )
    return split.selectExpr("row_id", "player_name", "idx AS game_idx", "held_out")


def fantasy_projections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rostered player's projected fantasy score, from all games and from the last ten.

    Gains and losses are projected by separate per-player models. The score is their difference.
    """
    inputs = Inputs(spark, data_dir)
    projected = projections.compute_player_projections(
        inputs.table("player_games"), ["fantasy"]
    )
    roster_projections = projections.build_fantasy_table(
        projected, inputs.table("rosters")
    )
    return (
        Warehouse(spark, output_dir)
        .table("fantasy_projections")
        .replace(roster_projections)
    )


def stat_projections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write overall and recent points, rebounds and assists projections per rostered player."""
    inputs = Inputs(spark, data_dir)
    projected = projections.compute_player_projections(
        inputs.table("player_games"), projections.STATS
    )
    roster_projections = projections.build_stats_table(
        projected, inputs.table("rosters")
    )
    return (
        Warehouse(spark, output_dir)
        .table("stat_projections")
        .replace(roster_projections)
    )


def blended_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the full-history, last-ten and last-five projections 1:1:2 for the dashboard."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    return projections.blend_projections(games, rosters, MEASURES).select(
        "roster_id",
        "measure",
        "player",
        "proj_full",
        "proj_last10",
        "proj_last5",
        "blend",
    )


def points_model_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each player's points model coefficients for inspection and reuse without refitting."""
    coefficients = points_models.fit_player_coefficients(
        Inputs(spark, data_dir).table("player_games")
    )
    return Warehouse(spark, output_dir).table("points_models").replace(coefficients)


def model_holdout_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout error of each player's points model with a simple average baseline."""
    return points_models.compute_holdout_errors(
        Inputs(spark, data_dir).table("player_games")
    )


def position_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one points model per position as a fallback for players with too few games."""
    inputs = Inputs(spark, data_dir)
    games = inputs.table("player_games")
    rosters = inputs.table("rosters")
    return points_models.fit_position_coefficients(games, rosters)


def blend_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for blending overall and recent form, and compare them with the fixed weights."""
    return form.fit_blend_weights(Inputs(spark, data_dir).table("player_games"))


def next_game_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save one model for all players, and use it to forecast each player's last game.

    The saved model is reloaded before predicting, so the forecasts match what its users will get.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = forecast.build_examples(Inputs(spark, data_dir).table("player_games"))
    model = forecast.train_model(examples)
    if model:
        store = VersionedStore(spark, warehouse.path("forecast_model"))
        commit = store.begin()
        model.save(commit.folder)
        store.finish(commit)
        model = LinearRegressionModel.load(commit.folder)
    return warehouse.table("next_game_forecast").replace(
        forecast.predict_target_games(examples, model)
    )
