"""Build lists of URLs to download from the links in previously saved pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    struct,
)

from rimcast.functions import markup
from rimcast.functions.paths import absolute_url, file_name, last_path_segment
from rimcast.operators.joins import with_membership_flag, lookup_join
from rimcast.sources.scratch import materialize

BASE_URL = "https://stats.example"


def filter_by_season(pages: DataFrame, season: int) -> DataFrame:
    """Keep the pages whose file name contains the season, ignoring directory names."""
    return pages.filter(file_name(col("path")).contains(str(season)))


def extract_hrefs(pages: DataFrame) -> DataFrame:
    """Return one ``href`` row per link in the pages."""
    return pages.select(explode(markup.links(col("html"))).alias("href"))


def get_saved_file_names(pages: DataFrame) -> DataFrame:
    """Return the distinct file names for which a fetch returned content."""
    fetched = pages.filter(markup.has_content(col("html")))
    return fetched.select(file_name(col("path")).alias("file_name")).distinct()


def _resolve_urls(links: DataFrame, base_url: str) -> DataFrame:
    url = concat(lit(base_url), "href")
    return links.select(url.alias("url"), last_path_segment(url).alias("file_name"))


def _deduplicate_by_file_name(urls: DataFrame) -> DataFrame:
    return urls.groupBy("file_name").agg(F.min("url").alias("url"))


def get_known_leagues(season_pages: DataFrame) -> DataFrame:
    """Return the leagues that have a fetched page for any season."""
    league = regexp_extract(file_name(col("path")), r"\A(.+)_[0-9]{4}_games\.html\z", 1)
    return season_pages.select(league.alias("league")).filter("league != ''")


def build_season_fetch_list(
    leagues: DataFrame, season: int, base_url: str
) -> DataFrame:
    """List each league's season index page, which links to the monthly schedules."""
    href = format_string(f"/leagues/%s_{season}_games.html", "league")
    return _deduplicate_by_file_name(
        _resolve_urls(leagues.select(href.alias("href")), base_url)
    )


def schedule_downloads(
    season_pages: DataFrame, season: int, base_url: str
) -> DataFrame:
    """List the season's monthly schedule pages, including saved ones because they change daily."""
    return _deduplicate_by_file_name(
        _resolve_urls(extract_hrefs(filter_by_season(season_pages, season)), base_url)
    )


def extract_box_score_links(schedule_pages: DataFrame, base_url: str) -> DataFrame:
    """Return ``(url, file_name)`` for each link to a box score page, including duplicates."""
    href = col("href")
    links = extract_hrefs(schedule_pages).filter(
        href.contains("boxscores") & href.contains(".html")
    )
    return _resolve_urls(links, base_url)


def game_downloads(
    schedule_pages: DataFrame, saved: DataFrame, season: int, base_url: str
) -> DataFrame:
    """List the season's box score pages whose file names are not in ``saved``."""
    links = _deduplicate_by_file_name(
        extract_box_score_links(filter_by_season(schedule_pages, season), base_url)
    )
    return links.join(saved, "file_name", "left_anti")


def find_unsaved_box_scores(
    schedule_pages: DataFrame, saved: DataFrame, base_url: str
) -> DataFrame:
    """Return the distinct box score URLs, from any season, whose file names are not in ``saved``."""
    links = extract_box_score_links(schedule_pages, base_url)
    return (
        lookup_join(links, saved, "file_name", "left_anti")
        .select("url", "file_name")
        .distinct()
    )


def build_team_fetch_list(teams: DataFrame, season: int, base_url: str) -> DataFrame:
    """List the page of every tracked team. Rosters change, so these are always refetched."""
    url = concat(lit(f"{base_url}/teams/"), "team_code", lit(f"/{season}.html"))
    return teams.select(
        "team_code",
        lit(season).alias("season"),
        url.alias("url"),
        concat("team_code", lit(".html")).alias("file_name"),
    )


def get_first_successful_fetches(
    pages: DataFrame, taken: DataFrame | None = None
) -> DataFrame:
    """Return the earliest non-empty fetch for each ``file_name`` that is not in ``taken``.

    Fetches are selected by name and id, so the content of discarded pages is never shuffled.
    """
    named_pages = pages.withColumn("file_name", file_name(col("path")))
    earliest_page_id = F.min(struct("fetched_at", "page_id"))["page_id"].alias(
        "page_id"
    )
    first_fetches = (
        named_pages.filter(markup.has_content(col("html")))
        .groupBy("file_name")
        .agg(earliest_page_id)
    )
    if taken is not None:
        first_fetches = first_fetches.join(taken, "file_name", "left_anti")
    flagged_pages = with_membership_flag(
        named_pages, materialize(first_fetches.select("page_id")), "is_first"
    )
    return flagged_pages.filter("is_first").select(*named_pages.columns)


def extract_numbered_links(pages: DataFrame) -> DataFrame:
    """Extract every link from arbitrary pages, with its index, absolute URL and target file name."""
    links = pages.select(
        "page_id",
        "url",
        posexplode(markup.links(col("html"))).alias("link_idx", "href"),
    )
    return (
        links.withColumn("link_url", absolute_url(col("href"), col("url")))
        .withColumn("file_name", last_path_segment(col("link_url")))
        .drop("url")
    )
