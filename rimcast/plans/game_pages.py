"""Parse saved box score pages into game log rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    format_string,
    get,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from rimcast.functions import cells, markup
from rimcast.functions.paths import file_name, stem
from rimcast.operators.ranking import find_duplicate_rows
from rimcast.plans.game_log import clean_box_score_lines, build_scored_log
from rimcast.schemas import BOX_CELLS
from rimcast.sources.scratch import materialize

# Ids of the tables on a game page that the game log is built from.
LINE_SCORE_TABLE_ID = "line_score"
BOX_SCORE_ID_TEMPLATE = "box-%s-game-basic"
# Number of totals rows at the end of a box score.
FOOTER_ROWS = 2

SIDES = ("away", "home")
RESULT_COLUMNS = ("game_id", "game_date", "away", "home", "away_score", "home_score")


def with_file_names(pages: DataFrame) -> DataFrame:
    """Add a ``file_name`` column derived from each page's path."""
    return pages.withColumn("file_name", file_name(col("path")))


def _contenders(pages: DataFrame) -> DataFrame:
    """Return the non-empty HTML pages, to be deduplicated to the lowest page id per file name."""
    is_usable = col("file_name").endswith(".html") & markup.has_content(col("html"))
    return with_file_names(pages).filter(is_usable)


def repeats(pages: DataFrame) -> DataFrame:
    """Return the materialized ``page_id`` of every duplicate fetch of a file.

    Deduplication uses only file names and ids, and scans the pages once.
    """
    page_keys = materialize(_contenders(pages).select("page_id", "file_name"))
    return materialize(
        find_duplicate_rows(page_keys, ["file_name"], "page_id").select("page_id")
    )


def standing_pages(pages: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Merge ``pages`` with ``existing`` and return each file name's canonical fetch as ``stands``.

    ``displaced`` holds the previous canonical fetch if a new page has superseded it.
    """
    fetch = struct("page_id", "path", "fetched_at").alias("stands")
    candidates = _contenders(pages).select(
        "file_name", fetch, lit(False).alias("stood")
    )
    if existing is not None:
        candidates = candidates.union(existing.select("file_name", "stands", lit(True)))
    canonical = F.min("stands")
    previous = F.min(when(col("stood"), col("stands")))
    return candidates.groupBy("file_name").agg(
        canonical.alias("stands"),
        when(previous != canonical, previous).alias("displaced"),
    )


def audit_game_pages(pages: DataFrame) -> DataFrame:
    """Validate each page and set its ``status`` to "ok" or the first failed check.

    The input must have an ``is_repeat`` column. Only pages that pass the cheap checks are parsed.
    Accepted pages gain the game result and both teams' box score rows; rejected pages keep their
    HTML for quarantine.
    """
    name, html = col("file_name"), col("html")
    pre_parse_status = (
        when(~name.endswith(".html"), "not_html")
        .when(~markup.has_content(html), "empty")
        .when(col("is_repeat"), "repeat")
        .when(col("game_date").isNull(), "bad_date")
    )
    html_to_parse = when(col("status").isNull(), html)
    table_id_pattern = f"{LINE_SCORE_TABLE_ID}|{BOX_SCORE_ID_TEMPLATE % '.+'}"
    parsed = (
        with_file_names(pages)
        .withColumns({"game_id": stem(name), "game_date": cells.leading_date(name)})
        .withColumn("status", pre_parse_status)
        .withColumn(
            "tables", markup.tables(html_to_parse, table_id_pattern, 1 + len(BOX_CELLS))
        )
        .withColumn("line_score", _get_table_rows(lit(LINE_SCORE_TABLE_ID)))
    )
    for i, side in enumerate(SIDES):
        line = get("line_score", i)
        total = cells.integer(try_element_at(line, lit(-1)))
        parsed = parsed.withColumns({side: get(line, 0), f"{side}_score": total})
        parsed = parsed.withColumn(
            f"{side}_rows", _get_table_rows(format_string(BOX_SCORE_ID_TEMPLATE, side))
        )

    post_parse_status = (
        when(col("line_score").isNull(), "no_line_score")
        .when((size("line_score") != 2) | _any_null(*RESULT_COLUMNS), "bad_line_score")
        .when(_any_null("away_rows", "home_rows"), "no_box_score")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("status", coalesce("status", post_parse_status))
        .withColumn("html", when(col("status") != "ok", html))
        .drop("is_repeat", "tables", "line_score")
    )


def _get_table_rows(table_id: Column) -> Column:
    return try_element_at("tables", table_id)["rows"]


def _any_null(*columns: str) -> Column:
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def get_rejected_pages(audited: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the rejected pages in the quarantine schema. Works for any audited page type."""
    columns = ("page_id", "path", "file_name", "fetched_at", "status", "html")
    return audited.filter("status != 'ok'").select(*columns, *extra_columns)


def game_log(
    audited: DataFrame, season: int, footer_rows: int = FOOTER_ROWS
) -> DataFrame:
    """Build game log rows from the accepted pages. Duplicate lines within a page are kept."""
    box_scores = expr("stack(2, away, away_rows, home, home_rows) AS (team, rows)")
    player_rows = F.slice("rows", 1, greatest(size("rows") - footer_rows, lit(0)))
    cell_columns = (
        get("cells", i).alias(name)
        for i, name in enumerate(("player_name", *BOX_CELLS))
    )
    lines = (
        audited.filter("status = 'ok'")
        .select(*RESULT_COLUMNS, box_scores)
        .select(*RESULT_COLUMNS, "team", explode(player_rows).alias("cells"))
        .select(*RESULT_COLUMNS, "team", *cell_columns)
    )
    return build_scored_log(clean_box_score_lines(lines), season)


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Explode every HTML table that has an id into its data rows, with the table's headings."""
    tables = pages.select(
        "page_id", explode(markup.tables(col("html"))).alias("table_id", "table")
    )
    rows = tables.select(
        "page_id",
        "table_id",
        "table.headings",
        posexplode("table.rows").alias("row_idx", "cells"),
    )
    return rows.select("page_id", "table_id", "row_idx", "headings", "cells")
