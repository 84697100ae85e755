"""A global model for all players that forecasts a game from pregame features.

The per-player projections use statistics from the same game as features. This model uses earlier
games only: the player's form, minutes and number of prior games, home advantage, and what the
opponent has conceded above expectation in earlier months.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from rimcast.operators.joins import lookup_join
from rimcast.plans.form import compute_pregame_means
from rimcast.plans.game_log import filter_played_games
from rimcast.sources.scratch import materialize

# Features for predicting the residual between a score and the player's pregame mean.
FEATURES = {
    "form_last10": "fantasy_last10 - fantasy_all",
    "form_last5": "fantasy_last5 - fantasy_all",
    "minutes_trend": "mp_last5 - mp_all",
    "novelty": "1 / (idx + 1)",
    "novel_score": "fantasy_all / (idx + 1)",
    "novel_minutes": "mp_all / (idx + 1)",
    "at_home": "team = home",
}
# Pseudo-count that shrinks an opponent's mean residual towards 0.
OPPONENT_PRIOR_ROWS = 50
REGULARIZATION_PARAM = 0.01


def build_examples(games: DataFrame) -> DataFrame:
    """Build features for every game after a player's first, flagging the last as ``is_target``.

    Outcomes of target games never leak into any feature.
    """
    examples = materialize(
        compute_pregame_means(filter_played_games(games), "fantasy", "mp").selectExpr(
            "player_name",
            "row_id",
            "opponent",
            "trunc(game_date, 'month') AS month",
            "fantasy AS actual",
            "fantasy_all AS baseline",
            "fantasy - fantasy_all AS surprise",
            "idx = n - 1 AS is_target",
            *(f"float({formula}) AS {name}" for name, formula in FEATURES.items()),
        )
    )
    enriched = lookup_join(
        examples,
        materialize(_compute_opponent_history(examples)),
        ["opponent", "month"],
    )
    return VectorAssembler(
        inputCols=[*FEATURES, "concedes"], outputCol="features"
    ).transform(enriched)


def _compute_opponent_history(examples: DataFrame) -> DataFrame:
    training_residual = when(~col("is_target"), col("surprise"))
    monthly_totals = examples.groupBy("opponent", "month").agg(
        F.sum(training_residual).alias("total"), count(training_residual).alias("n")
    )
    opponent_window = Window.partitionBy("opponent").orderBy("month")
    preceding_frame = opponent_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_mean = F.sum("total").over(preceding_frame) / (
        F.sum("n").over(preceding_frame) + OPPONENT_PRIOR_ROWS
    )
    return monthly_totals.select(
        "opponent", "month", coalesce(smoothed_mean, lit(0.0)).alias("concedes")
    )


def train_model(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit the model on the non-target examples, or return None if there are none."""
    training = examples.filter("NOT is_target").select("features", "surprise")
    if training.isEmpty():
        return None
    return LinearRegression(
        labelCol="surprise", regParam=REGULARIZATION_PARAM, solver="normal"
    ).fit(training)


def predict_target_games(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Forecast the target games, falling back to the player's mean if there is no model.

    Forecasts are rounded to four decimals to mask nondeterministic floating-point summation order.
    """
    targets = examples.filter("is_target")
    scored = (
        model.transform(targets)
        if model
        else targets.withColumn("prediction", lit(0.0))
    )
    forecast = F.round(col("baseline") + col("prediction"), 4)
    return scored.select(
        "player_name", "row_id", "actual", "baseline", forecast.alias("forecast")
    )
