"""Rolling player form and how well it predicts the next game."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expr,
    inline,
    lag,
    lit,
    struct,
)

from rimcast.functions.scoring import RANK_DECIMALS, backtest_blend, dashboard_blend
from rimcast.operators.least_squares import LinearModel, with_training_terms
from rimcast.operators.ranking import top_k
from rimcast.plans.game_log import build_career_sequences
from rimcast.plans.player_stats import daily_leaders, coefficient_of_variation
from rimcast.sources.scratch import materialize

RECENT_WINDOW_SIZES = (10, 5)
BLEND_MODEL = LinearModel(
    "fantasy", ("fantasy_all", "fantasy_last10", "fantasy_last5"), intercept=False
)


def compute_postgame_form(games: DataFrame) -> DataFrame:
    """Compute each player's fantasy averages and rolling coefficient of variation after each game."""

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        frames = {k: window.rowsBetween(1 - k, 0) for k in RECENT_WINDOW_SIZES}
        means = {
            f"mean_last{k}": avg("fantasy").over(frames[k]) for k in RECENT_WINDOW_SIZES
        }
        return {**means, "dev_last10": coefficient_of_variation("fantasy", frames[10])}

    game_no = col("idx") + 1
    numbered = build_career_sequences(games).numbered(
        ["fantasy"], build_rolling_columns, reach=max(RECENT_WINDOW_SIZES) - 1
    )
    return numbered.select(
        "row_id",
        "player_name",
        "game_date",
        game_no.alias("game_no"),
        (col("fantasy_total") / game_no).alias("mean_all"),
        "mean_last10",
        "mean_last5",
        "dev_last10",
    )


def compute_pregame_means(games: DataFrame, *columns: str) -> DataFrame:
    """Return every game after a player's first, with means over the preceding games.

    For each of ``columns``, which must be non-null, add ``<column>_all``, ``<column>_last10`` and
    ``<column>_last5``. ``idx`` is the number of preceding games, and ``previous_date`` is the date
    of the most recent one.
    """

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        means = {
            f"{column}_last{k}": avg(column).over(window.rowsBetween(-k, -1))
            for column in columns
            for k in RECENT_WINDOW_SIZES
        }
        return {**means, "previous_date": lag("game_date").over(window)}

    numbered = build_career_sequences(games).numbered(
        columns, build_rolling_columns, reach=max(RECENT_WINDOW_SIZES)
    )
    overall_means = {
        f"{c}_all": expr(f"try_divide({c}_total - {c}, idx)") for c in columns
    }
    return numbered.filter("idx > 0").withColumns(overall_means)


def evaluate_baselines(games: DataFrame) -> DataFrame:
    """Compute MAE and bias by season for the simple averages and both blends as game predictors."""
    overall, last10, last5 = map(col, BLEND_MODEL.features)
    predictors = {
        "all": overall,
        "last10": last10,
        "last5": last5,
        "dashboard_blend": dashboard_blend(overall, last10, last5),
        "backtest_blend": backtest_blend(overall, last10),
    }
    metrics = (
        struct(
            lit(name).alias("predictor"),
            "season",
            count("*").alias("n_games"),
            avg(F.abs(prediction - col("fantasy"))).alias("mae"),
            avg(prediction - col("fantasy")).alias("bias"),
        )
        for name, prediction in predictors.items()
    )
    by_season = compute_pregame_means(games, "fantasy").groupBy("season")
    return by_season.agg(array(*metrics).alias("scores")).select(inline("scores"))


def evaluate_picks(games: DataFrame, k: int) -> DataFrame:
    """Compare the top ``k`` players by pregame form with the actual top ``k`` on each date.

    Players without an earlier game cannot be picked, but can be in the actual top ``k``. A pick
    uses the player's first row of the date, so no same-day results leak into its form. A pick is a
    hit if the player name is among the date's leaders.
    """
    expected = F.round(dashboard_blend(*map(col, BLEND_MODEL.features)), RANK_DECIMALS)
    candidates = (
        compute_pregame_means(games, "fantasy")
        .filter("previous_date < game_date")
        .select("game_date", "player_name", "fantasy", expected.alias("expected"))
    )
    picks = top_k(
        candidates, ["game_date"], [desc("expected"), "player_name"], k, "place"
    )
    predicted_top, actual_top = (
        df.select("game_date", "player_name", col("fantasy").alias(name))
        for name, df in (("picked", picks), ("best", daily_leaders(games, k)))
    )
    return (
        predicted_top.join(actual_top, ["game_date", "player_name"], "full")
        .groupBy("game_date")
        .agg(
            count("picked").alias("n_picks"),
            expr("count(picked, best) AS n_hits"),
            avg("picked").alias("picked_mean"),
            avg("best").alias("best_mean"),
        )
    )


def fit_blend_weights(games: DataFrame) -> DataFrame:
    """Fit blend weights on earlier seasons and compare them with the fixed weights on the latest.

    Only games with at least ten prior games are used, so that the three averages can differ.
    """
    is_test = col("season") == games.select(F.max("season")).scalar()
    examples = materialize(
        compute_pregame_means(games, "fantasy")
        .filter(col("idx") >= max(RECENT_WINDOW_SIZES))
        .select(*BLEND_MODEL.columns, is_test.alias("is_test"))
    )
    training = with_training_terms(examples.filter("NOT is_test"), [BLEND_MODEL])
    fit = (
        training.agg(BLEND_MODEL.sums().alias("sums"))
        .select(BLEND_MODEL.fit("sums"))
        .first()[0]
    )

    averages = list(map(col, BLEND_MODEL.features))
    prediction = sum(weight * average for weight, average in zip(fit.slopes, averages))
    return examples.filter("is_test").agg(
        lit(fit.n_train).cast("long").alias("n_train"),
        count("*").alias("n_test"),
        *(
            lit(w).alias(name)
            for name, w in zip(("w_all", "w_last10", "w_last5"), fit.slopes)
        ),
        avg(F.abs(prediction - col("fantasy"))).alias("mae_fitted"),
        avg(F.abs(dashboard_blend(*averages) - col("fantasy"))).alias("mae_fixed"),
    )
