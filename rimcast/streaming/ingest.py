"""Streaming ingestion of pages and feed rows into the download queue, game log and injuries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, unix_date

from rimcast.functions.cells import leading_date
from rimcast.functions.paths import stem
from rimcast.functions.scoring import CURRENT_SEASON
from rimcast.operators.joins import lookup_join
from rimcast.plans import feed, fetch_lists, game_pages, injuries
from rimcast.plans.fetch_lists import BASE_URL
from rimcast.plans.game_log import clean_box_score_lines
from rimcast.session import run_concurrently, small_batches
from rimcast.sources.inputs import spread
from rimcast.sources.scratch import materialize
from rimcast.streaming.runner import LiveTable


def _game_date_partition_key(name: str) -> Column:
    """Return the state partition key for a game id or file name: its epoch day, or 0 if undated."""
    return coalesce(unix_date(leading_date(col(name))), lit(0))


def stream_game_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Queue each missing box score page once, as the schedule pages that link to it arrive.

    URLs are deduplicated in Spark's state store, so no batch needs to read the queue.
    """
    live = LiveTable(spark, data_dir, output_dir, "download_queue", ["schedule_pages"])
    saved_files = materialize(
        fetch_lists.get_saved_file_names(live.inputs.table("game_pages"))
    )
    pages = live.source("schedule_pages")
    return live.write_changes(
        fetch_lists.find_unsaved_box_scores(pages, saved_files, base_url)
    )


def stream_game_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Incrementally update the game log as game pages arrive, parsing each page only once.

    A state table partitioned by game date tracks each game's canonical page. A late-arriving page
    with a lower id supersedes it, and the game's rows are replaced or deleted.
    """
    live = LiveTable(spark, data_dir, output_dir, "game_log", ["game_pages"])
    page_state = live.state(
        "standing_pages", ["file_name"], _game_date_partition_key("file_name")
    )
    quarantine = live.output("quarantine/live_pages")

    def merge_batch(pages: DataFrame, tag: str) -> None:
        previous = (
            page_state.read(only=game_pages.with_file_names(pages))
            if page_state.exists()
            else None
        )
        canonical = page_state.upsert(game_pages.standing_pages(pages, previous), tag)
        canonical_ids = canonical.select(
            "stands.page_id", lit(False).alias("is_repeat")
        )
        flagged = (
            spread(pages)
            .join(canonical_ids, "page_id", "left")
            .fillna({"is_repeat": True})
        )
        with small_batches(pages.sparkSession):
            audited = materialize(game_pages.audit_game_pages(flagged))

        superseded = canonical.filter("displaced IS NOT NULL").select(
            "file_name", "displaced.*", lit("repeat").alias("status")
        )
        stale_game_ids = superseded.select(stem(col("file_name")).alias("game_id"))
        rejected = game_pages.get_rejected_pages(audited).unionByName(
            superseded, allowMissingColumns=True
        )
        game_log = game_pages.game_log(audited, season).distinct()
        run_concurrently(
            pages.sparkSession,
            lambda: live.table.upsert(game_log, tag, clear=stale_game_ids),
            lambda: quarantine.append(rejected, tag),
        )

    return live.run(live.source("game_pages"), merge_batch)


def stream_feed_game_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Join streaming box score rows to line scores, regardless of arrival order.

    A later line score may contradict an earlier one, and a stream-stream join cannot retract rows.
    Incoming rows are instead stored by game date, and each batch rebuilds only the affected games.
    """
    live = LiveTable(
        spark, data_dir, output_dir, "feed_game_log", ["box_lines", "line_scores"]
    )
    feed_state = live.state("received", part=_game_date_partition_key("game_id"))
    box_lines = live.source("box_lines").withColumn("is_score", lit(False))
    line_scores = live.source("line_scores").withColumn("is_score", lit(True))

    def rebuild_games(batch_df: DataFrame, tag: str) -> None:
        affected_ids = materialize(
            feed_state.append(batch_df, tag).select("game_id").distinct()
        )
        game_rows = lookup_join(
            feed_state.read(only=affected_ids), affected_ids, "game_id", "left_semi"
        )
        results = materialize(
            feed.get_valid_game_results(game_rows.filter("is_score"), season)
        )
        game_log = feed.game_log(
            clean_box_score_lines(game_rows.filter("NOT is_score")), results, season
        )
        live.table.upsert(game_log, tag, clear=affected_ids)

    return live.run(
        box_lines.unionByName(line_scores, allowMissingColumns=True), rebuild_games
    )


def stream_injury_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each player's latest injury report; an older report never overwrites a newer one."""
    live = LiveTable(spark, data_dir, output_dir, "injury_status", ["injury_reports"])
    return live.write_changes(
        injuries.get_latest_reports(live.source("injury_reports"))
    )
