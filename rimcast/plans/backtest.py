"""Backtest the projections on held-out games.

On each evaluation date, every player's latest game is held out and the rest form the history.
Players whose latest game falls on that date are projected from history alone and compared with
their actual results. Any number of dates can be evaluated in a single plan.
"""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from rimcast.functions.scoring import (
    adjust_for_defence,
    backtest_blend,
    strict_position_group,
)
from rimcast.operators.holdout import find_oversized_lengths
from rimcast.operators.joins import lookup_join, with_bloom_filter_flag
from rimcast.plans import defence
from rimcast.plans.game_log import (
    GAME_ORDER,
    MEASURES,
    build_career_sequences,
    get_latest_game_date,
    filter_played_games,
)
from rimcast.plans.projections import (
    STATS,
    index_games_for_fitting,
    compute_projections,
)
from rimcast.plans.rosters import get_first_positions, join_to_rosters
from rimcast.session import run_concurrently
from rimcast.sources.scratch import materialize

# The history is shorter than the full log, so the holdout fraction is lower than the dashboard's.
HELD_OUT_SHARE = Fraction("0.15")

# For most dates, this many trailing rows include every row the defence ratings need.
SHORTLIST_ROWS = 8 * defence.ROWS_PER_DATE

_CANDIDATE_KEY = ["player_name", "eval_date"]


def last_date(games: DataFrame) -> date | None:
    """Return the latest date on which a game was played, or None for an empty log."""
    return filter_played_games(games).agg(F.max("game_date")).first()[0]


def get_month_end_dates(games: DataFrame) -> list[date]:
    """Return the latest game date of each calendar month."""
    months = (
        filter_played_games(games)
        .groupBy(trunc("game_date", "month"))
        .agg(F.max("game_date"))
    )
    return sorted(end for _, end in months.collect())


def label_last_games(games: DataFrame) -> DataFrame:
    """Label the ``row_id`` of each player's last game "test" if on the latest date, else "stale"."""
    games = filter_played_games(games)
    last_games = games.groupBy("player_name").agg(
        F.max(struct(*GAME_ORDER)).alias("game")
    )
    role = when(col("game.game_date") == get_latest_game_date(games), "test").otherwise(
        "stale"
    )
    return last_games.select("game.row_id", role.alias("role"))


class Replay:
    """Point-in-time views of the game log as of ``dates``, which must be ascending and non-empty.

    The dates define consecutive periods. Each player's last game per period is computed once and
    determines both the candidates for each date and the date on which a game enters the history.
    """

    def __init__(self, games: DataFrame, dates: Sequence[date | None]):
        self._dates = [lit(day).cast("date") for day in dates]
        period_end = coalesce(
            *(when(col("game_date") <= day, day) for day in self._dates)
        )
        self._games = filter_played_games(games).filter(
            col("game_date") <= self._dates[-1]
        )
        self._by_period = self._games.withColumn("eval_date", period_end)

        periods = self._by_period.groupBy(*_CANDIDATE_KEY).agg(
            count("*").alias("n"),
            F.max(struct(*GAME_ORDER, "opponent", *MEASURES)).alias("last"),
        )
        player_window = Window.partitionBy("player_name").orderBy("eval_date")
        self._last_games = materialize(
            periods.select(
                *_CANDIDATE_KEY,
                "last.*",
                (F.sum("n").over(player_window) - 1).alias("n"),
                lead("eval_date").over(player_window).alias("next_period"),
            )
        )

    def candidates(self, measures: Sequence[str]) -> DataFrame:
        """Return the held-out games on the evaluation dates, with projections if history exists."""
        targets = self._last_games.filter("game_date = eval_date")
        history_sizes = targets.select(*_CANDIDATE_KEY, "n")
        sequences = build_career_sequences(
            with_bloom_filter_flag(
                self._games, targets, "player_name", "wanted"
            ).filter("wanted")
        )
        numbered = index_games_for_fitting(sequences, measures).drop("n")
        history = sequences.join(numbered, history_sizes).filter("idx < n")
        oversized_lengths = (
            find_oversized_lengths(history_sizes) if sequences.frequent else []
        )
        projected = compute_projections(
            history,
            _CANDIDATE_KEY,
            measures,
            share=HELD_OUT_SHARE,
            lengths=oversized_lengths,
        )
        return targets.join(projected, _CANDIDATE_KEY, "left")

    def _contenders(self) -> DataFrame:
        """Return rows that may be among their date's last history rows; ``set_aside`` flags holdouts.

        Each date is pruned to a shortlist map-side. The shortlist is sufficient if it has as many
        never-held-out rows as the ratings need. Only the remaining dates, on which nearly every
        row is a player's last game, fall back to a full lookup.
        """
        last_games = self._last_games.selectExpr(
            *_CANDIDATE_KEY, "row_id AS last_id", "next_period"
        )
        rows = self._by_period.select(
            *_CANDIDATE_KEY, *GAME_ORDER, "opponent", "mp", *MEASURES
        )

        def with_holdout_flag(df: DataFrame) -> DataFrame:
            is_last = col("row_id") == col("last_id")
            return lookup_join(df, last_games, _CANDIDATE_KEY).withColumn(
                "set_aside", is_last
            )

        shortlists = materialize(
            with_holdout_flag(defence.get_last_rows_per_date(rows, SHORTLIST_ROWS))
        )
        needs_fallback = (count("*") == SHORTLIST_ROWS) & (
            count_if(~col("set_aside")) < defence.ROWS_PER_DATE
        )
        fallback_dates = (
            shortlists.groupBy("game_date")
            .agg(needs_fallback.alias("is_thin"))
            .filter("is_thin")
        )
        is_fallback_date = col("game_date").isin(
            [row.game_date for row in fallback_dates.collect()]
        )
        return shortlists.filter(~is_fallback_date).unionByName(
            with_holdout_flag(rows.filter(is_fallback_date))
        )

    def impact(self, rosters: DataFrame) -> DataFrame:
        """Compute defence ratings per evaluation date from each game date's last history rows."""
        effective_date = when(col("set_aside"), col("next_period")).otherwise(
            col("eval_date")
        )
        history = self._contenders().withColumn("eval_date", effective_date)

        def get_rating_rows(df: DataFrame) -> DataFrame:
            return defence.get_last_rows_per_date(
                df, defence.ROWS_PER_DATE, by=["eval_date"]
            )

        rating_rows = get_rating_rows(history.filter("eval_date IS NOT NULL"))
        if len(self._dates) > 1:
            # History is cumulative: carry rows forward to later dates and re-rank with newer rows.
            remaining_dates = F.filter(
                array(*self._dates), lambda day: day >= col("eval_date")
            )
            rating_rows = get_rating_rows(
                rating_rows.withColumn("eval_date", explode(remaining_dates))
            )
        return defence.impact(rating_rows, rosters, by=["eval_date"])

    def player_errors(self, rosters: DataFrame) -> DataFrame:
        """Return the inputs, projection and actual score for each date and rostered candidate."""
        position_groups = get_first_positions(rosters, "player").select(
            col("player").alias("player_name"),
            strict_position_group(col("pos")).alias("pos_group"),
        )
        join_keys = ["eval_date", "pos_group", "opponent"]
        impact, candidates = run_concurrently(
            rosters.sparkSession,
            lambda: self.impact(rosters).select(*join_keys, "fantasy_impact"),
            lambda: self.candidates(["fantasy"]).join(position_groups, "player_name"),
        )
        blend = backtest_blend(col("fantasy_full"), col("fantasy_last10"))
        status = (
            when(col("fantasy_full").isNull(), "no_history")
            .when(col("fantasy_impact").isNull(), "no_impact")
            .otherwise("scored")
        )
        return join_to_rosters(
            rosters, lookup_join(candidates, impact, join_keys, "left")
        ).select(
            "eval_date",
            "roster_id",
            "player",
            "opponent",
            "pos_group",
            col("fantasy_full").alias("proj_full"),
            col("fantasy_last10").alias("proj_last10"),
            "fantasy_impact",
            adjust_for_defence(blend, col("fantasy_impact")).alias("projection"),
            col("fantasy").alias("actual"),
            status.alias("status"),
        )

    def scores(self, rosters: DataFrame) -> DataFrame:
        """Compute the mean absolute error per date, including dates with no scored players."""
        errors = self.player_errors(rosters)
        date_spine = errors.sparkSession.range(1, numPartitions=1).select(
            explode(array(*self._dates)).alias("eval_date")
        )
        return (
            errors.unionByName(date_spine, allowMissingColumns=True)
            .groupBy("eval_date")
            .agg(
                _mean_absolute_error("projection", "actual").alias("mae"),
                count_if(col("status") == "scored").alias("n_scored"),
                count_if(col("status") == "no_impact").alias("n_no_impact"),
            )
        )

    def stat_scores(self, rosters: DataFrame) -> DataFrame:
        """Compute the MAE of each points, rebounds and assists projection on the final date."""
        eval_date = self._dates[-1]
        projected = self.candidates(STATS).filter(
            (col("eval_date") == eval_date) & (col("n") > 0)
        )
        metrics = (
            struct(
                lit(stat).alias("measure"),
                lit(span).alias("span"),
                eval_date.alias("eval_date"),
                count("*").alias("n_scored"),
                _mean_absolute_error(f"{stat}_{span}", stat).alias("mae"),
            )
            for stat in STATS
            for span in ("full", "last10")
        )
        summary = join_to_rosters(rosters, projected).agg(
            array(*metrics).alias("scores")
        )
        return summary.select(inline("scores"))


def _mean_absolute_error(predicted: str, actual: str) -> Column:
    return avg(F.abs(col(predicted) - col(actual)))
