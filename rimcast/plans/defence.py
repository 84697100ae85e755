"""Defence ratings: how much each team concedes to guards, forwards and centers.

A negative impact means that the team concedes less to a position than the average team.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    desc,
    expr,
    grouping_id,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from rimcast.functions.scoring import position_group
from rimcast.operators.components import find_component_roots
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import top_k
from rimcast.plans.game_log import MEASURES
from rimcast.sources.scratch import materialize

# Appearances shorter than this many minutes are not informative about a defence.
MIN_MINUTES = 25
# Number of log rows per date used for the backtest's defence ratings.
ROWS_PER_DATE = 45
# Number of recent games used for a team's current defence rating.
CURRENT_GAMES = 12
# Number of hash buckets for opponent start dates. Bounds the broadcast; must be a power of two.
OPPONENT_BUCKETS = 2**16
ADJUSTMENT_ITERATIONS = 10
# Iterations in one plan reuse the shuffled totals; materializing the effects truncates the lineage.
ITERATIONS_PER_PLAN = 5
# Distinct counts keep the 2**14 smallest hashes: exact up to that many, within about 1% beyond.
SKETCH_BITS = 14


def filter_qualifying_games(games: DataFrame) -> DataFrame:
    """Keep the log rows with enough minutes to count towards a defence rating."""
    return games.filter(col("mp") >= MIN_MINUTES)


def get_last_rows_per_date(
    games: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the last ``k`` rows of each game date, ordered by player name and row id."""
    order = [desc("player_name"), desc("row_id")]
    return top_k(games, [*by, "game_date"], order, k, "place").drop("place")


def get_last_games_per_opponent(games: DataFrame, k: int) -> DataFrame:
    """Return the opposing players' rows from each team's last ``k`` games."""
    game_key = ["opponent", "game_date", "game_id"]
    order = [desc("game_date"), desc("game_id")]
    latest = top_k(games.select(*game_key).distinct(), ["opponent"], order, k, "place")
    # Null opponents never match. Filtering them explicitly lets both joins reuse one ranking.
    latest = latest.filter(col("opponent").isNotNull())
    return lookup_join(_prune_older_games(games, latest), latest, game_key, "left_semi")


def _prune_older_games(games: DataFrame, selected_games: DataFrame) -> DataFrame:
    """Drop rows that predate their opponent's ``selected_games``, without shuffling the log.

    Opponents in a hash bucket share its earliest start date, so some older rows may remain, but
    rows of selected games are never dropped.
    """
    bucket = xxhash64("opponent").bitwiseAND(OPPONENT_BUCKETS - 1)
    start_dates = selected_games.groupBy(bucket.alias("_bucket")).agg(
        F.min("game_date").alias("_start")
    )
    is_recent = (bucket == col("_bucket")) & (col("game_date") >= col("_start"))
    return games.join(broadcast(start_dates), is_recent, "left_semi")


def conceded(games: DataFrame, rosters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate conceded totals and the row count ``n`` by opponent and position group.

    A log row counts once for each roster row of its player. Both sides are pre-aggregated and
    duplicates become weights, so a frequent name on either side causes no join fan-out.
    """
    player_totals = (
        filter_qualifying_games(games)
        .groupBy(*by, "opponent", col("player_name").alias("player"))
        .agg(count("*").alias("n"), *(F.sum(name).alias(name) for name in MEASURES))
    )
    roster_counts = (
        rosters.select("player", position_group(col("pos")).alias("pos_group"))
        .dropna()
        .groupBy("player", "pos_group")
        .agg(count("*").cast("double").alias("listings"))
    )
    weighted_sums = (
        F.sum(col(name) * col("listings")).alias(name) for name in ("n", *MEASURES)
    )
    return (
        lookup_join(player_totals, roster_counts, "player")
        .groupBy(*by, "pos_group", "opponent")
        .agg(*weighted_sums)
    )


def merge_conceded_totals(totals: DataFrame) -> DataFrame:
    """Combine the conceded totals of several sets of games."""
    sums = (F.sum(name).alias(name) for name in ("n", *MEASURES))
    return totals.groupBy("pos_group", "opponent").agg(*sums)


def compute_ratings(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute means and impacts from conceded totals.

    The impact is a team's mean minus the average across teams, divided by the team's own mean.
    """
    group_cols = [*by, "pos_group"]
    means = totals.selectExpr(
        *group_cols, "opponent", *(f"{m} / n AS {m}_mean" for m in MEASURES)
    )
    baselines = means.groupBy(*group_cols).agg(
        *(avg(f"{m}_mean").alias(f"{m}_usual") for m in MEASURES)
    )
    impacts = (
        f"try_divide({m}_mean - {m}_usual, {m}_mean) AS {m}_impact" for m in MEASURES
    )
    # Broadcast only three rows (per evaluation date). A window would put all teams in three tasks.
    return means.join(broadcast(baselines), group_cols).selectExpr(
        *means.columns, *impacts
    )


def impact(games: DataFrame, rosters: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rate every team's defence by position, separately for each date in the ``by`` columns."""
    return compute_ratings(conceded(games, rosters, by), by)


def compute_league_relative_ratings(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Rate each defence against the average of its own league.

    A league is a connected component of the team-opponent graph, named after its smallest team code.
    """
    leagues = find_component_roots(games, "team", "opponent").withColumnRenamed(
        "node", "opponent"
    )
    means = materialize(
        conceded(games, rosters)
        .join(leagues, "opponent", "left")
        .selectExpr(
            "pos_group",
            "opponent",
            "coalesce(root, opponent) AS league",
            "fantasy / n AS fantasy_mean",
        )
    )
    league_means = means.groupBy("league", "pos_group").agg(
        avg("fantasy_mean").alias("league_mean")
    )
    return lookup_join(means, league_means, ["league", "pos_group"]).selectExpr(
        *means.columns,
        "league_mean",
        "try_divide(fantasy_mean - league_mean, league_mean) AS impact",
    )


def estimate_opponent_effects(
    games: DataFrame, iterations: int = ADJUSTMENT_ITERATIONS
) -> DataFrame:
    """Estimate each team's ``effect`` in fantasy points, adjusted for the players it faced.

    Player levels and team effects are estimated alternately, each as the mean residual given the
    other. The iterations run on totals per player and opponent rather than on the full log.
    """
    matchup_totals = materialize(
        filter_qualifying_games(games)
        .groupBy("player_name", "opponent")
        .agg(count("*").alias("n"), F.sum("fantasy").alias("total"))
    )

    def mean_residual(estimate_col: str) -> Column:
        return expr(f"sum(total - n * {estimate_col}) / sum(n)")

    with_effects = matchup_totals.withColumn("effect", lit(0.0))
    for iteration in range(1, iterations + 1):
        levels = with_effects.groupBy("player_name").agg(
            mean_residual("effect").alias("level")
        )
        with_levels = lookup_join(matchup_totals, levels, "player_name")
        effects = with_levels.groupBy("opponent").agg(
            mean_residual("level").alias("effect")
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            effects = materialize(effects)
        with_effects = lookup_join(matchup_totals, effects, "opponent")
    return with_effects.groupBy("opponent").agg(
        F.sum("n").alias("n_rows"),
        (F.sum("total") / F.sum("n")).alias("fantasy_mean"),
        F.max("effect").alias("effect"),
    )


def compute_sample_sizes(games: DataFrame) -> DataFrame:
    """Count qualifying rows and approximate distinct players over a season and opponent cube.

    The log is sketched once per season and opponent, and the coarser levels merge those sketches.
    Theta sketches are used because their estimate depends only on the set of names.
    """
    sketches = (
        filter_qualifying_games(games)
        .groupBy("season", "opponent")
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(xxhash64("player_name"), SKETCH_BITS).alias("players"),
        )
    )
    levels = array(*map(lit, ("season_opponent", "season", "opponent", "all")))
    cube = sketches.cube("season", "opponent").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("n_rows").alias("n_rows"),
        theta_sketch_estimate(theta_union_agg("players", SKETCH_BITS)).alias(
            "n_players"
        ),
    )
    return cube.select("level", "season", "opponent", "n_rows", "n_players")
