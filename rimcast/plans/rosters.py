"""Parse rosters from team pages and detect changes to the stored player list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    map_contains_key,
    min_by,
    posexplode,
    try_element_at,
    when,
)

from rimcast.functions import cells, markup
from rimcast.functions.names import plain_spelling, without_two_way_suffix
from rimcast.functions.paths import file_name, stem
from rimcast.operators.joins import lookup_join

# Team page table ids, each mapped to its column names from left to right.
TEAM_TABLES = {
    "roster": "shirt_number player pos height weight birth_date country years_exp college".split(),
    "injuries": "player team_name update_text description".split(),
}


def audit_team_pages(team_pages: DataFrame) -> DataFrame:
    """Parse each team page's ``tables`` and set its ``status`` by whether it has a roster."""
    has_roster = map_contains_key("tables", "roster")
    max_columns = len(TEAM_TABLES["roster"])
    return (
        team_pages.withColumn("file_name", file_name(col("path")))
        .filter(col("file_name").endswith(".html"))
        .withColumn(
            "tables", markup.tables(col("html"), "|".join(TEAM_TABLES), max_columns)
        )
        .withColumn("status", when(has_roster, "ok").otherwise("no_roster"))
        .withColumn("html", when(~has_roster, col("html")))
    )


def extract_team_table(audited: DataFrame, table_id: str) -> DataFrame:
    """Extract one table's data rows from every team page as named string columns."""
    rows = try_element_at("tables", lit(table_id))["rows"]
    exploded = audited.select(
        "page_id", "file_name", posexplode(rows).alias("place", "cells")
    )
    return exploded.select(
        "page_id",
        "file_name",
        "place",
        stem(col("file_name")).alias("team"),
        *(get("cells", i).alias(name) for i, name in enumerate(TEAM_TABLES[table_id])),
    )


def roster(audited: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build each team's roster, with metric units and the player names used in box scores.

    Unparseable numbers default to 0, which also covers the "R" given as a rookie's experience.
    """
    roster_rows = extract_team_table(audited, "roster").withColumn(
        "roster_name", without_two_way_suffix(plain_spelling("player"))
    )
    players = lookup_join(roster_rows, aliases, "roster_name", "left").select(
        cells.first_integer(col("shirt_number")).alias("shirt_number"),
        coalesce("log_name", "roster_name").alias("player"),
        "pos",
        cells.height_cm(col("height")).alias("height_cm"),
        cells.weight_kg(col("weight")).alias("weight_kg"),
        cells.long_date(col("birth_date")).alias("birth_date"),
        "country",
        "college",
        cells.integer(col("years_exp")).alias("years_exp"),
        "team",
    )
    return players.filter("player != ''").fillna(0).distinct()


def join_to_rosters(
    rosters: DataFrame, stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join stats keyed by ``player_name`` to every roster row with that name."""
    return lookup_join(
        rosters, stats.withColumnRenamed("player_name", "player"), "player", how
    )


def get_first_positions(rosters: DataFrame, *keys: str) -> DataFrame:
    """Return the position at the lowest roster id per ``keys`` group, even if it is null."""
    return rosters.groupBy(*keys).agg(min_by("pos", "roster_id").alias("pos"))


def diff_rosters(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the existing ``(team, player, pos)`` rows with an incoming roster.

    A player missing from the incoming roster is "removed" only if the team has any incoming rows,
    and "kept" otherwise, because an unparseable page must not delete a team's whole roster.
    """
    old = existing.selectExpr("team", "player", "pos AS old_pos", "true AS is_old")
    new = incoming.groupBy("team", "player").agg(
        F.min("pos").alias("new_pos"), lit(True).alias("is_new")
    )
    incoming_teams = incoming.select("team", lit(True).alias("was_read")).distinct()
    joined = lookup_join(
        old.join(new, ["team", "player"], "full"), incoming_teams, "team", "left"
    )
    change = (
        when(col("is_old").isNull(), "added")
        .when(col("is_new") & col("old_pos").eqNullSafe(col("new_pos")), "same")
        .when(col("is_new"), "changed")
        .when(col("was_read"), "removed")
        .otherwise("kept")
    )
    return joined.select("team", "player", "old_pos", "new_pos", change.alias("change"))
