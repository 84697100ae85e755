"""Build the calendar of played and upcoming games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, size, upper, when

from rimcast.functions import cells, markup
from rimcast.functions.paths import file_name
from rimcast.operators.joins import lookup_join
from rimcast.operators.sequences import KeyedSequences
from rimcast.plans.fetch_lists import filter_by_season
from rimcast.plans.game_log import get_latest_game_date
from rimcast.sources.scratch import materialize

# Each game on a schedule page has one <th> (the date) and four <td> cells with this CSS class.
GAME_CELL_CLASS = "left"
GAME_CELLS = ("away", "home", "arena", "note")


def audit(schedule_pages: DataFrame, season: int) -> DataFrame:
    """Extract the game cells from the season's pages and add a validation ``status``.

    A page with a missing cell is rejected entirely, since every later game would be misaligned.
    """
    is_aligned = size("cells.td") == size("cells.th") * len(GAME_CELLS)
    return (
        filter_by_season(schedule_pages, season)
        .withColumn("file_name", file_name(col("path")))
        .withColumn(
            "cells", markup.extract_cells_by_class(col("html"), GAME_CELL_CLASS)
        )
        .withColumn("status", when(is_aligned, "ok").otherwise("misaligned_cells"))
        .withColumn("html", when(~is_aligned, col("html")))
    )


def calendar(audited: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per game listed on the accepted pages, without deduplicating."""
    dates = when(col("status") == "ok", col("cells.th"))
    games = audited.select(
        "cells.td", *extra_columns, posexplode(dates).alias("place", "date")
    )
    start_idx = col("place") * len(GAME_CELLS)
    return games.select(
        cells.short_date(col("date")).alias("game_date"),
        *(
            get("td", start_idx + offset).alias(name)
            for offset, name in enumerate(GAME_CELLS)
        ),
        *extra_columns,
    ).drop("note")


def get_upcoming_games(
    calendar: DataFrame, teams: DataFrame, games: DataFrame
) -> DataFrame:
    """Return one row per team for each game after the log's latest date, using team codes."""
    codes = teams.groupBy(upper("full_name").alias("name")).agg(
        F.min("team_code").alias("code")
    )
    fixtures = calendar.filter(col("game_date") > get_latest_game_date(games))
    for side in ("away", "home"):
        keyed = fixtures.withColumn("name", upper(side))
        fixtures = (
            lookup_join(keyed, codes, "name")
            .drop(side, "name")
            .withColumnRenamed("code", side)
        )
    unpivot_sql = (
        "stack(2, home, away, true, away, home, false) AS (team, opponent, at_home)"
    )
    return fixtures.selectExpr("game_date", unpivot_sql).distinct()


# Sort order used to number a team's upcoming games.
FIXTURE_ORDER = ("game_date", "opponent", "at_home")


def number_fixtures(upcoming: DataFrame) -> DataFrame:
    """Add ``game_no`` to the upcoming games, starting at 1 for each team's next game."""
    indexed = KeyedSequences(materialize(upcoming), "team", FIXTURE_ORDER).numbered()
    return indexed.select(
        "team", (col("idx") + 1).cast("int").alias("game_no"), *FIXTURE_ORDER
    )
