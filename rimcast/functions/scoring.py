"""Business rules for fantasy scoring, seasons, home/away teams, positions and projection blends."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Each of these earns one fantasy point.
POSITIVE_STATS = ("pts", "trb", "ast", "stl", "blk", "fg", "fg3", "ft")
# Each turnover and missed shot costs one point. Misses derive from (attempted, made) column pairs.
MISSED_SHOT_COLUMNS = {
    "fg_missed": ("fga", "fg"),
    "fg3_missed": ("fg3a", "fg3"),
    "ft_missed": ("fta", "ft"),
}

# Seasons are named after the year they end in.
CURRENT_SEASON = 2024

# Guards, forwards and centers, in order of precedence for mixed positions such as "F-C".
POSITION_GROUPS = ("G", "F", "C")

PICKS_PER_DATE = 10
# When players are ranked, projections that are equal to this many decimal places are tied.
RANK_DECIMALS = 6


def missed_shots() -> dict[str, Column]:
    """Return missed field goals, three-pointers and free throws, keyed by column name."""
    return {
        name: col(attempted).cast("long") - col(made)
        for name, (attempted, made) in MISSED_SHOT_COLUMNS.items()
    }


def fantasy_scores() -> dict[str, Column]:
    """Return fantasy points gained, points lost and net score. Each is null on 32-bit overflow."""
    plus = sum(map(col, POSITIVE_STATS), lit(0).cast("long"))
    minus = sum(missed_shots().values(), col("tov"))
    scores = {"fantasy_plus": plus, "fantasy_minus": minus, "fantasy": plus - minus}
    return {name: score.try_cast("int") for name, score in scores.items()}


def season_of(game_date: Column, current: int = CURRENT_SEASON) -> Column:
    """Return ``current`` for games after 1 September of the prior year, else ``current - 1``."""
    return when(game_date > date(current - 1, 9, 1), current).otherwise(current - 1)


def select_by_home_away(if_away: str, if_home: str) -> Column:
    """Select column ``if_away`` when the row's team is the away team, otherwise ``if_home``."""
    return when(col("team") == col("away"), col(if_away)).otherwise(col(if_home))


def position_group(pos: Column) -> Column:
    """Return the first of G, F and C that a position contains (case-insensitive), or null."""
    return coalesce(
        *(when(pos.rlike(f"(?i){group}"), group) for group in POSITION_GROUPS)
    )


def strict_position_group(pos: Column) -> Column:
    """Map exactly PG or SG to G, exactly SF or PF to F, and anything else, including null, to C."""
    return (
        when(pos.isin("PG", "SG"), "G").when(pos.isin("SF", "PF"), "F").otherwise("C")
    )


def dashboard_blend(full: Column, last10: Column, last5: Column) -> Column:
    """Return the dashboard's weighted mean, which gives the last five games double weight."""
    return (full + last10 + 2 * last5) / 4


def backtest_blend(full: Column, last10: Column) -> Column:
    """Return the blended projection tracked in the evaluation log.

    The weights sum to 5/3, so it overestimates. It is kept so that new log entries remain
    comparable with old ones; ``backtest_baselines`` shows the effect on accuracy.
    """
    return full + last10 * 2 / 3


def adjust_for_defence(projection: Column, impact: Column) -> Column:
    """Scale a projection by how much the opponent concedes relative to the baseline."""
    return projection * (1 + impact)
