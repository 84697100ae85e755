"""Test page downloads against a file-based mock site and recorded responses."""

import os
import random
from functools import partial

import pytest

from rimcast.jobs import downloads, pages
from rimcast.schemas import INPUT_SCHEMAS
from rimcast.sources import web
from rimcast.sources.inputs import Inputs
from tests.support import awkward, plain_pages
from tests.support.data import (
    make_dataframe,
    collect_records,
    run_reference_sql,
    write_rows,
    write_tables,
)


@pytest.fixture
def site(tmp_path):
    month_links = (
        '<a href="/leagues/AA_2024_games-may.html"><a href=".elsewhere.example/x">'
    )
    game_links = "".join(
        f'<a href="/boxscores/2024050{day}0BEE.html">' for day in (1, 2, 3)
    )
    box_score = awkward.game_page(random.Random(1))
    files = {
        "leagues/AA_2024_games.html": (
            f'<a href="/about.html"><div id="content"><ul class="filter">{month_links}</ul></div>'
        ),
        "leagues/AA_2024_games-may.html": f'<div id="all_schedule">{game_links}</div>',
        "boxscores/202405010BEE.html": f"<div id=content>{box_score}</div>",
        "boxscores/202405020BEE.html": "<h1>Too many requests</h1>",
        "teams/ANT/2024.html": awkward.table("roster", [["7", "Søren Šarić"]]),
    }
    for name, html in files.items():
        (tmp_path / "site" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "site" / name).write_bytes(html.encode())
    return tmp_path / "site"


def test_fetch_retries_with_linear_backoff(site, monkeypatch):
    delays = []

    def fake_sleep(seconds):
        delays.append(seconds)
        if len(delays) == 2:
            (site / "late.html").write_text("at last")

    monkeypatch.setattr(web.time, "sleep", fake_sleep)
    source = web.Site(site.as_uri())
    assert source.fetch(f"{site.as_uri()}/late.html") == {"tries": 2, "html": "at last"}
    assert source.fetch(f"{site.as_uri()}/never.html")["tries"] == 3
    assert delays == [5, 10, 5, 10, 15]


def test_second_crawl_skips_already_saved_games(spark, site, tmp_path, output_dir):
    write_rows(
        tmp_path / "teams.parquet",
        "teams",
        [dict(team_code="ANT", full_name="ALDER ANTS")],
    )

    def crawl(**options):
        report_df = downloads.fetch_pages(
            spark,
            str(tmp_path),
            output_dir,
            base_url=site.as_uri(),
            pause_seconds=0,
            **options,
        )
        return {
            row["file_name"]: (row["status"], row["tries"])
            for row in collect_records(report_df)
        }

    expected_on_every_run = {
        "AA_2024_games.html": ("saved", 1),
        "AA_2024_games-may.html": ("saved", 1),
        "x": ("failed", 0),
        "202405020BEE.html": ("failed", 3),
        "202405030BEE.html": ("failed", 3),
        "ANT.html": ("saved", 1),
    }
    assert crawl(leagues="AA") == expected_on_every_run | {
        "202405010BEE.html": ("saved", 1)
    }
    assert crawl() == expected_on_every_run

    saved_tables = Inputs(spark, output_dir)
    assert [
        "Søren" in page["html"]
        for page in collect_records(saved_tables.table("team_pages"))
    ] == [True]
    assert [
        page["status"]
        for page in collect_records(pages.game_page_audit(spark, output_dir))
    ] == ["ok"]


def test_interrupted_crawl_preserves_committed_pages(
    spark, tmp_path, monkeypatch, stopped_at
):
    monkeypatch.setattr(
        downloads, "Recording", partial(web.Recording, pages_per_commit=5)
    )
    hrefs = [f"/boxscores/{number}.html" for number in range(10)]
    schedule_html = "".join(f'<a href="{href}">' for href in hrefs)
    data_dir = write_tables(
        tmp_path,
        schedule_pages=awkward.saved([("AA_2024_games-may.html", schedule_html)]),
        site_responses=[
            dict(
                response_id=i,
                url=plain_pages.BASE_URL + href,
                try_no=1,
                html="<p id=content>x</p>",
            )
            for i, href in enumerate(hrefs)
        ],
    )
    with stopped_at("game_pages/000002"):
        downloads.fetch_pages(spark, data_dir, f"{tmp_path}/out")
    committed_count = Inputs(spark, f"{tmp_path}/out").table("game_pages").count()
    assert 0 < committed_count < 10
    assert (
        downloads.fetch_pages(spark, data_dir, f"{tmp_path}/out").count()
        == 10 - committed_count
    )


def test_replay_uses_first_attempt_matching_selector(spark):
    expected_html = "<p id=content>good</p>"
    ignored_html = "<p id=content>late</p>"
    rate_limit_html = "<p id='content x'>Too many requests</p>"
    attempts_by_url = {
        "at once": [(1, expected_html), (2, ignored_html)],
        "third": [(1, None), (2, rate_limit_html), (3, expected_html)],
        "recorded twice": [(1, None), (1, ignored_html), (2, expected_html)],
        "empty": [(1, "<p id=content></p>"), (2, ignored_html)],
        "fourth": [(2, rate_limit_html), (4, ignored_html)],
        "unlisted": [(1, expected_html)],
    }
    rows = enumerate(
        (url, *attempt) for url in attempts_by_url for attempt in attempts_by_url[url]
    )
    responses_df = spark.createDataFrame(
        [(i, *row) for i, row in rows], INPUT_SCHEMAS["site_responses"]
    )
    fetch_list_df = make_dataframe(
        spark,
        [
            dict(url=url, file_name=url)
            for url in [*list(attempts_by_url)[:-1], "silent"]
        ],
    )
    actual = web.Recording(responses_df).download(fetch_list_df, "#content").collect()
    assert {row.url: (row.html, row.tries, row.error) for row in actual} == {
        "at once": ("good", 1, None),
        "third": ("good", 3, None),
        "recorded twice": ("good", 2, None),
        "empty": ("", 1, None),
        "fourth": (None, 3, web.MISSING_SECTION_ERROR),
        "silent": (None, 3, web.NO_RESPONSE_ERROR),
    }


def test_attempted_urls_match_fetch_lists(spark, output_dir):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = collect_records(downloads.fetch_pages(spark, data_dir, output_dir))

    def get_attempted_urls(kind):
        return sorted(row["url"] for row in report if row["kind"] == kind)

    schedule_pages = collect_records(Inputs(spark, output_dir).table("schedule_pages"))
    links = {
        href for page in schedule_pages for href in plain_pages.Page(page["html"]).links
    }
    saved_links = {
        f"/boxscores/{page['name']}"
        for page in plain_pages.saved(data_dir, "game_pages")
        if page["html"]
    }
    new_game_urls = {
        plain_pages.BASE_URL + href
        for href in links - saved_links
        if plain_pages.is_box_score(href)
    }
    known_game_urls = {row["url"] for row in plain_pages.game_fetch_list(data_dir)}
    assert (
        get_attempted_urls("game_pages")
        == sorted(known_game_urls | new_game_urls)
        != sorted(known_game_urls)
    )
    schedule_fetch_list = plain_pages.schedule_fetch_list(data_dir)
    assert {row["url"] for row in schedule_fetch_list} <= set(
        get_attempted_urls("schedule_pages")
    )
    assert get_attempted_urls("team_pages") == sorted(
        run_reference_sql(data_dir, "team_fetch_list")["url"].to_pylist()
    )
