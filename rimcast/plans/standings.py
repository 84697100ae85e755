"""Team standings, derived from the final scores denormalized onto every game log row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc

from rimcast.operators.ranking import last_row_per_key, top_k
from rimcast.sources.scratch import materialize

FORM_GAMES = 10


def get_team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game's latest log row into one row per team. Home and away must differ."""
    game_cols = (
        "game_id",
        "game_date",
        "season",
        "away",
        "home",
        "away_score",
        "home_score",
    )
    versions = games.groupBy(*game_cols).agg(F.max("row_id").alias("row_id"))
    stack_expr = "stack(2, away, away_score, home_score, home, home_score, away_score)"
    return (
        last_row_per_key(versions, ["game_id"], ["row_id"])
        .filter("away != home")
        .selectExpr(
            "season",
            "game_date",
            "game_id",
            f"{stack_expr} AS (team, scored, conceded)",
        )
    )


def compute_standings(games: DataFrame) -> DataFrame:
    """Compute wins, losses, average scores and recent wins by season and team.

    A tie counts as neither a win nor a loss.
    """
    team_games = materialize(get_team_games(games))
    keys = ["season", "team"]
    wins = count_if(col("scored") > col("conceded"))
    records = team_games.groupBy(keys).agg(
        count("*").alias("n_games"),
        wins.alias("wins"),
        count_if(col("scored") < col("conceded")).alias("losses"),
        (wins / count("*")).alias("win_rate"),
        avg("scored").alias("points_for"),
        avg("conceded").alias("points_against"),
    )
    recent = top_k(
        team_games, keys, [desc("game_date"), desc("game_id")], FORM_GAMES, "recency"
    )
    return records.join(
        recent.groupBy(keys).agg(wins.alias(f"wins_last{FORM_GAMES}")), keys
    )
