"""Training data, coefficients and holdout errors for the points models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from rimcast.functions.scoring import position_group
from rimcast.operators.holdout import mark_held_out
from rimcast.operators.least_squares import (
    anchor_columns,
    with_anchors,
    with_training_terms,
)
from rimcast.operators.sequences import KeyedSequences
from rimcast.plans.game_log import build_career_sequences, filter_played_games
from rimcast.plans.projections import (
    HELD_OUT_SHARE,
    POINTS_MODEL,
    index_games_for_fitting,
)
from rimcast.plans.rosters import get_first_positions
from rimcast.sources.scratch import materialize

# Coefficients and errors smaller than this are numerical noise.
ZERO_TOLERANCE = 1e-7


def split_train_holdout(games: DataFrame) -> DataFrame:
    """Return played games with their career index ``idx`` and a ``held_out`` flag."""
    return _split_sequences(build_career_sequences(filter_played_games(games)))


def _split_sequences(sequences: KeyedSequences) -> DataFrame:
    indexed = index_games_for_fitting(sequences, ["pts"])
    return mark_held_out(indexed, HELD_OUT_SHARE, sequences.frequent.values())


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _get_coefficient_columns() -> dict[str, Column]:
    slopes = {
        f"b_{name}": col("fit.slopes")[i]
        for i, name in enumerate(POINTS_MODEL.features)
    }
    return {"intercept": col("fit.intercept"), **slopes}


def _fit_player_models(split: DataFrame) -> DataFrame:
    sums = (
        with_training_terms(split, [POINTS_MODEL], "NOT held_out")
        .groupBy("player_name")
        .agg(
            POINTS_MODEL.sums().alias("sums"),
            expr("avg(pts) FILTER (WHERE NOT held_out) AS mean"),
        )
    )
    return sums.select("player_name", "mean", POINTS_MODEL.fit("sums").alias("fit"))


def fit_player_coefficients(games: DataFrame) -> DataFrame:
    """Fit a points model on each player's training games and return its coefficients."""
    return _fit_player_models(split_train_holdout(games)).select(
        "player_name",
        "fit.n_train",
        *(
            _zero_if_negligible(value).alias(name)
            for name, value in _get_coefficient_columns().items()
        ),
    )


def compute_holdout_errors(games: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of each model and of a training-mean baseline."""
    sequences = build_career_sequences(filter_played_games(games))
    split = _split_sequences(sequences)
    columns = ("player_name", "piece", "held_out", *POINTS_MODEL.columns)
    split = materialize(split.select(*columns, *anchor_columns(split)))
    holdout = sequences.join(split.filter("held_out"), _fit_player_models(split))

    def mean_absolute_error(prediction: Column) -> Column:
        return _zero_if_negligible(avg(F.abs(prediction - col("pts"))))

    return holdout.groupBy("player_name").agg(
        F.max("fit.n_train").alias("n_train"),
        count("*").alias("n_test"),
        mean_absolute_error(POINTS_MODEL.predict("fit")).alias("model_mae"),
        mean_absolute_error(col("mean")).alias("mean_mae"),
    )


def fit_position_coefficients(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Fit one points model per position group on all of its players' games.

    Sums are pre-aggregated per player, so the roster join does not shuffle game rows.
    """
    games = filter_played_games(games)
    player_sums = (
        with_training_terms(
            with_anchors(games, games, "player_name", [POINTS_MODEL]), [POINTS_MODEL]
        )
        .groupBy(col("player_name").alias("player"))
        .agg(POINTS_MODEL.sums().alias("sums"))
    )
    positions = get_first_positions(rosters, "player")
    groups = positions.select(
        "player", position_group(col("pos")).alias("pos_group")
    ).dropna()
    group_sums = POINTS_MODEL.pooled(
        player_sums.join(groups, "player").drop("player"), "pos_group"
    )
    return group_sums.withColumn("fit", POINTS_MODEL.fit("sums")).select(
        "pos_group",
        col("fit.n_train").alias("n_rows"),
        *(value.alias(name) for name, value in _get_coefficient_columns().items()),
        "fit.rmse",
    )
