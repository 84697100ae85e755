"""Projections from per-player linear models.

To project a target over a span of games, a fraction of them is held out, a model is fitted on the
rest, and its predictions are averaged over the whole span. The model is linear, so that average
is its prediction for the span's mean features. One aggregation therefore yields both the fit and
the projection, for all models and spans at once.
"""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, bround, col, expr, inline, lit, struct

from rimcast.functions.scoring import dashboard_blend, missed_shots
from rimcast.operators import least_squares
from rimcast.operators.holdout import mark_held_out
from rimcast.operators.least_squares import (
    LinearModel,
    model_columns,
    with_training_terms,
)
from rimcast.operators.sequences import KeyedSequences
from rimcast.plans.game_log import build_career_sequences, filter_played_games
from rimcast.plans.rosters import join_to_rosters
from rimcast.schemas import RATE_CELLS

# Targets and their features. Free throws are listed twice, which affects the minimum-norm solution
# for a player with few games.
FANTASY_PLUS_MODEL = LinearModel(
    "fantasy_plus", ("mp", "pts", "trb", "ast", "stl", "blk", "ft", "fg3", "ft")
)
FANTASY_MINUS_MODEL = LinearModel(
    "fantasy_minus", ("mp", "tov", "fg_missed", "fg3_missed", "ft_missed")
)
POINTS_MODEL = LinearModel("pts", ("mp", "fga", "fta", "fg3a"))
REBOUNDS_MODEL = LinearModel("trb", ("mp", "orb", "drb"))
ASSISTS_MODEL = LinearModel("ast", ("mp", "ast"))

# Each measure is a signed sum of the projections of its models.
MODELS = {
    "fantasy": {FANTASY_PLUS_MODEL: 1, FANTASY_MINUS_MODEL: -1},
    "pts": {POINTS_MODEL: 1},
    "trb": {REBOUNDS_MODEL: 1},
    "ast": {ASSISTS_MODEL: 1},
}
STATS = ("pts", "trb", "ast")

HELD_OUT_SHARE = Fraction("0.2")


def index_games_for_fitting(
    sequences: KeyedSequences, measures: Sequence[str]
) -> DataFrame:
    """Index each player's games, adding anchors for the least-squares sums of very long careers."""
    indexed = sequences.numbered()
    if max(sequences.frequent.values(), default=0) <= least_squares.EXACT_ROWS:
        return indexed
    games = sequences.frequent_rows().withColumns(missed_shots())
    models = [model for measure in measures for model in MODELS[measure]]
    return least_squares.with_anchors(indexed, games, "player_name", models)


def compute_projections(
    indexed: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    recent: Sequence[int] = (10,),
    share: Fraction = HELD_OUT_SHARE,
    lengths: Iterable[int] = (),
) -> DataFrame:
    """Compute projections per ``keys`` group from games with an index ``idx`` and group size ``n``.

    Returns the keys, ``<measure>_full`` and, for each k in ``recent``, ``<measure>_last<k>``,
    which falls back to the full projection if there are at most k games. ``lengths`` is passed to
    ``mark_held_out``.
    """
    models = [model for measure in measures for model in MODELS[measure]]
    columns = model_columns(models)
    derived = {
        name: misses for name, misses in missed_shots().items() if name in columns
    }
    anchors = least_squares.anchor_columns(indexed)
    games = indexed.withColumns(derived).select(*keys, "idx", "n", *columns, *anchors)
    split = mark_held_out(_explode_spans(games, recent), share, lengths)
    span_stats = (
        with_training_terms(split, models, "NOT held_out")
        .groupBy(*keys, "span")
        .agg(
            *(model.sums().alias(f"sums_{model.target}") for model in models),
            *(
                expr(f"sum(double({column})) / count(*) AS {column}")
                for column in columns
            ),
        )
    )
    fitted = span_stats.withColumns(
        {f"fit_{model.target}": model.fit(f"sums_{model.target}") for model in models}
    )
    projections = fitted.select(
        *keys, "span", *(_build_projection_column(m).alias(m) for m in measures)
    )

    def pivot_span(span: str, measure: str) -> Column:
        span_sql, full_sql = (
            f"max({measure}) FILTER (WHERE span = '{name}')" for name in (span, "full")
        )
        return expr(f"coalesce({span_sql}, {full_sql}) AS {measure}_{span}")

    spans = ["full", *(f"last{k}" for k in recent)]
    return projections.groupBy(*keys).agg(
        *(pivot_span(span, m) for span in spans for m in measures)
    )


def _explode_spans(games: DataFrame, recent: Sequence[int]) -> DataFrame:
    """Emit each game once per ``span`` it is in, with ``idx`` and ``n`` relative to that span."""
    spans = ["'full', idx, n"]
    spans += [f"'last{k}', if(n > {k}, idx - n + {k}, -1), {k}L" for k in recent]
    other_columns = [column for column in games.columns if column not in ("idx", "n")]
    exploded = games.selectExpr(
        *other_columns, f"stack({len(spans)}, {', '.join(spans)}) AS (span, idx, n)"
    )
    return exploded.filter("idx >= 0")


def _build_projection_column(measure: str) -> Column:
    """Sum the signed predictions of a measure's models, each rounded to two decimals.

    Rounding to six decimals first keeps floating-point noise from breaking half-even ties.
    """
    return sum(
        sign * bround(F.round(model.predict(f"fit_{model.target}"), 6), 2)
        for model, sign in MODELS[measure].items()
    )


def select_model_inputs(games: DataFrame) -> DataFrame:
    """Select only the game log rows and columns needed for projections."""
    unused = (
        "team",
        "game_id",
        "away",
        "home",
        "away_score",
        "home_score",
        "opponent",
        "season",
    )
    return filter_played_games(games).drop(*unused, *RATE_CELLS, "pf", "plus_minus")


def compute_player_projections(
    games: DataFrame, measures: Sequence[str], recent: Sequence[int] = (10,)
) -> DataFrame:
    """Compute projections for every ``player_name`` that has games with known minutes played."""
    sequences = build_career_sequences(filter_played_games(games))
    indexed = index_games_for_fitting(sequences, measures)
    lengths = sequences.frequent.values()
    return compute_projections(
        indexed, ["player_name"], measures, recent, lengths=lengths
    )


def build_fantasy_table(projections: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the fantasy projections for each roster row, over all games and over the last ten."""
    return join_to_rosters(rosters, projections).select(
        "roster_id",
        "player",
        col("fantasy_full").alias("proj_full"),
        col("fantasy_last10").alias("proj_last10"),
    )


def build_stats_table(projections: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return the points, rebounds and assists projections for each roster row."""
    columns = (f"{stat}_{span}" for span in ("full", "last10") for stat in STATS)
    return join_to_rosters(rosters, projections).select("roster_id", "player", *columns)


def blend_projections(
    games: DataFrame, rosters: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return three projections and their weighted ``blend`` per roster row and ``measure``."""
    spans = ("full", "last10", "last5")
    projections = join_to_rosters(
        rosters, compute_player_projections(games, measures, recent=(10, 5))
    )
    measure_structs = (
        struct(
            lit(measure).alias("measure"),
            *(col(f"{measure}_{span}").alias(f"proj_{span}") for span in spans),
        )
        for measure in measures
    )
    blend = dashboard_blend(*(col(f"proj_{span}") for span in spans))
    unpivoted = projections.select(*rosters.columns, inline(array(*measure_structs)))
    return unpivoted.withColumn("blend", blend)


def project_recent_points(last_ten: DataFrame) -> DataFrame:
    """Summarize and project each player's last ten games, which are numbered by ``recency``."""
    player_window = Window.partitionBy("player_name")
    summary = {
        "n_games": F.max("recency").over(player_window),
        "last_date": F.max("game_date").over(player_window),
        "fantasy_mean": avg("fantasy").over(player_window),
    }
    indexed = last_ten.withColumns(summary).selectExpr(
        "*", "bigint(n_games) AS n", "bigint(n_games - recency) AS idx"
    )
    projections = compute_projections(
        indexed, ["player_name", *summary], ["pts"], recent=()
    )
    return projections.withColumnRenamed("pts_full", "pts_last10")
