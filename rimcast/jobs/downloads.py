"""Jobs that build fetch lists, download pages and ingest them into the warehouse."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    to_date,
    when,
    xxhash64,
)

from rimcast.functions import markup
from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.plans import fetch_lists, game_pages, schedules
from rimcast.plans.fetch_lists import BASE_URL
from rimcast.session import run_concurrently
from rimcast.sources.inputs import Inputs
from rimcast.sources.scratch import materialize
from rimcast.sources.tables import Warehouse
from rimcast.sources.web import Recording, Site

# CSS selector of the section to save for each page type. Team pages are saved in full.
SECTION_SELECTORS = {
    "season_pages": "#content .filter",
    "schedule_pages": "#all_schedule",
    "game_pages": "#content",
    "team_pages": "",
}


def schedule_fetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Overwrite the fetch list of monthly schedule pages linked from a season's league pages."""
    pages = Inputs(spark, data_dir).table("season_pages")
    downloads = fetch_lists.schedule_downloads(pages, season, base_url)
    return Warehouse(spark, output_dir).table("schedule_fetch_list").replace(downloads)


def game_fetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Overwrite the fetch list of the season's box score pages that are not saved yet.

    A game is listed again if all its previous fetches were empty.
    """
    inputs = Inputs(spark, data_dir)
    saved_files = fetch_lists.get_saved_file_names(inputs.table("game_pages"))
    downloads = fetch_lists.game_downloads(
        inputs.table("schedule_pages"), saved_files, season, base_url
    )
    return Warehouse(spark, output_dir).table("game_fetch_list").replace(downloads)


def team_fetch_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Overwrite the fetch list of each tracked team's page for the season."""
    downloads = fetch_lists.build_team_fetch_list(
        Inputs(spark, data_dir).table("teams"), season, base_url
    )
    return Warehouse(spark, output_dir).table("team_fetch_list").replace(downloads)


def season_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seasons: Sequence[int] = (CURRENT_SEASON - 1, CURRENT_SEASON),
    base_url: str = BASE_URL,
) -> DataFrame:
    """Backfill the fetch lists and calendar for the given seasons, leaving other seasons unchanged.

    The schedule fetch list, the missing game pages and the calendar are written under ``seasons/``.
    Returns every stored row with its ``season`` and ``item`` type.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    season_pages = inputs.table("season_pages")
    schedule_pages = inputs.spread("schedule_pages")
    saved_files = materialize(
        fetch_lists.get_saved_file_names(inputs.table("game_pages"))
    )

    def union_seasons(plan: partial[DataFrame]) -> DataFrame:
        dfs = (
            plan(season=season).withColumn("season", lit(season))
            for season in set(seasons)
        )
        return reduce(DataFrame.union, dfs)

    audit_df = materialize(union_seasons(partial(schedules.audit, schedule_pages)))
    results = {
        "seasons/schedule_fetch_list": union_seasons(
            partial(fetch_lists.schedule_downloads, season_pages, base_url=base_url)
        ),
        "seasons/game_fetch_list": union_seasons(
            partial(
                fetch_lists.game_downloads,
                schedule_pages,
                saved_files,
                base_url=base_url,
            )
        ),
        "seasons/calendar": schedules.calendar(audit_df, "season"),
        "quarantine/seasons": game_pages.get_rejected_pages(audit_df, "season"),
    }
    seasons_df = spark.range(1).select(explode(lit(list(seasons))).alias("season"))
    tables = [warehouse.table(name) for name in results]
    upserts = zip(tables, results.values())
    run_concurrently(
        spark, *(partial(table.upsert, df, clear=seasons_df) for table, df in upserts)
    )
    item_dfs = (
        table.read().withColumn("item", lit(item))
        for table, item in zip(tables, ("schedule_page", "game_page", "calendar"))
    )
    stored_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), item_dfs
    )
    return stored_df.select(
        "season", "item", "file_name", "url", "game_date", "away", "home", "arena"
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from arbitrary web pages, with its absolute URL and file name."""
    return fetch_lists.extract_numbered_links(Inputs(spark, data_dir).table("pages"))


def land_game_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    backfill_before: date = date(2024, 3, 1),
) -> DataFrame:
    """Append newly fetched game pages to the page table and return metadata for all stored pages.

    The first non-empty fetch per file name is kept and never overwritten. A new table is first
    backfilled in its own run with fetches before ``backfill_before``; ``landed_run`` numbers runs.
    """
    fetches = Inputs(spark, data_dir).table("game_pages")
    table = Warehouse(spark, output_dir).table("game_pages")
    if not table.exists():
        backlog = fetches.filter(to_date("fetched_at") < backfill_before)
        table.append(
            fetch_lists.get_first_successful_fetches(backlog).withColumn(
                "landed_run", lit(1)
            )
        )
    new_pages = fetch_lists.get_first_successful_fetches(fetches, taken=table.read())
    table.append(new_pages.withColumn("landed_run", lit(len(table.commits()) + 1)))
    html_bytes = octet_length("html").cast("long").alias("html_bytes")
    return table.read().select("file_name", "page_id", html_bytes, "landed_run")


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
    base_url: str = BASE_URL,
    leagues: str = "",
    pause_seconds: float = Site.pause_seconds,
    connections: int = Site.connections,
) -> DataFrame:
    """Download a season's league, schedule, game and team pages, and report each URL's status.

    Each page gets up to three attempts with backoff, using ``connections`` concurrent tasks. If
    ``data_dir`` has a ``site_responses`` table, its recorded responses are used instead. Pages
    are committed in batches, so an interrupted run loses little progress.

    ``leagues`` is a comma-separated list of league codes and defaults to the leagues of the saved
    season pages. Game pages already in ``data_dir`` or the output are skipped. Other pages are
    upserted, and the previous version is kept if the fetch fails.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    if inputs.has("site_responses"):
        site = Recording(inputs.table("site_responses"))
    else:
        site = Site(base_url, pause_seconds=pause_seconds, connections=connections)
    crawler = _Crawler(site, inputs, warehouse)
    if leagues:
        leagues_df = spark.createDataFrame(
            [(code,) for code in leagues.split(",")], "league string"
        )
    else:
        leagues_df = fetch_lists.get_known_leagues(crawler.saved("season_pages"))

    crawler.fetch(
        "season_pages",
        fetch_lists.build_season_fetch_list(leagues_df, season, base_url),
    )
    schedule_urls = fetch_lists.schedule_downloads(
        crawler.saved("season_pages"), season, base_url
    )
    crawler.fetch("schedule_pages", schedule_urls)
    saved_files = fetch_lists.get_saved_file_names(crawler.saved("game_pages"))
    game_urls = fetch_lists.game_downloads(
        crawler.saved("schedule_pages"), saved_files, season, base_url
    )
    crawler.fetch("game_pages", game_urls)
    crawler.fetch(
        "team_pages",
        fetch_lists.build_team_fetch_list(inputs.table("teams"), season, base_url),
    )
    return reduce(DataFrame.union, crawler.reports)


class _Crawler:
    """Downloads, stores and logs pages for a single ``fetch_pages`` run."""

    def __init__(self, site: Site | Recording, inputs: Inputs, warehouse: Warehouse):
        self.site = site
        self.inputs = inputs
        self.warehouse = warehouse
        self.reports: list[DataFrame] = []

    def saved(self, kind: str) -> DataFrame:
        """Return the union of input and output pages of the given type, which may be empty."""
        outputs = Inputs(self.inputs.spark, self.warehouse.root)
        return self.inputs.optional(kind).union(outputs.optional(kind))

    def fetch(self, kind: str, fetch_list: DataFrame) -> None:
        """Download and store the pages in a fetch list in sequential batches."""
        fetch_list = materialize(fetch_list)
        n_batches = max(math.ceil(fetch_list.count() / self.site.pages_per_commit), 1)
        for batch_index in range(n_batches):
            batch_df = fetch_list.filter(
                pmod(xxhash64("url"), n_batches) == batch_index
            )
            self._store(kind, self.site.download(batch_df, SECTION_SELECTORS[kind]))

    def _store(self, kind: str, pages: DataFrame) -> None:
        """Assign new page ids, commit the non-empty pages and log every fetch."""
        max_id = coalesce(self.saved(kind).select(F.max("page_id")).scalar(), lit(0))
        page_id = max_id + 1 + monotonically_increasing_id()
        pages = materialize(pages.withColumn("page_id", page_id))

        has_content = markup.has_content(col("html"))
        table = self.warehouse.table(kind)
        non_empty_pages = pages.filter(has_content).select(
            "page_id",
            col("file_name").alias("path"),
            "fetched_at",
            "html",
            "file_name",
            lit(len(table.commits()) + 1).alias("landed_run"),
        )
        if table.key:
            table.upsert(non_empty_pages)
        else:
            table.append(non_empty_pages)

        status = when(has_content, "saved").when(col("error").isNull(), "empty")
        report = pages.select(
            lit(kind).alias("kind"),
            "file_name",
            "url",
            status.otherwise("failed").alias("status"),
            "tries",
            octet_length("html").alias("html_bytes"),
            "error",
        )
        self.reports.append(self.warehouse.table("fetch_log").append(report))
