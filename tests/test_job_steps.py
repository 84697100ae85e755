"""Tests for batch job outputs, idempotency and recovery from interruptions."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast

from rimcast.jobs import (
    dashboard,
    downloads,
    evaluation,
    feed,
    merges,
    pages,
    quality,
    runs,
)
from rimcast.jobs.players import last_ten_games
from rimcast.plans import backtest, defence
from rimcast.plans.headings import HEADINGS
from rimcast.schemas import INPUT_SCHEMAS
from rimcast.sources.inputs import Inputs
from rimcast.sources.tables import Warehouse
from tests.support import awkward, plain_models, plain_pages
from tests.support.data import (
    assert_same_rows,
    make_dataframe,
    collect_records,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def warehouse(spark, output_dir):
    return Warehouse(spark, output_dir)


def write_tables_with_overrides(directory, **overrides):
    return write_tables(directory, **awkward.tables() | overrides)


def test_fetch_lists_use_parameters_and_overwrite_previous_output(
    spark, awkward_dir, warehouse
):
    expected = {
        downloads.schedule_fetch_list: "https://mirror.example/old",
        downloads.game_fetch_list: "https://mirror.example/boxscores/old.html",
        downloads.team_fetch_list: "https://mirror.example/teams/ZZZ/2023.html",
    }
    for job, last_url in expected.items():
        job(spark, awkward_dir, warehouse.root)
        job(
            spark,
            awkward_dir,
            warehouse.root,
            season=2023,
            base_url="https://mirror.example",
        )
        assert (
            max(
                row["url"]
                for row in collect_records(warehouse.table(job.__name__).read())
            )
            == last_url
        )


def test_landing_resumes_and_preserves_raw_html(
    spark, awkward_dir, warehouse, stopped_at
):
    with stopped_at("000002.append"):
        downloads.land_game_pages(spark, awkward_dir, warehouse.root)
    for _ in range(2):
        landed_df = downloads.land_game_pages(spark, awkward_dir, warehouse.root)
        assert_same_rows(
            landed_df, run_reference_sql(awkward_dir, "land_game_pages").to_pylist()
        )
    html_by_page_id = {
        page["page_id"]: page["html"] for page in awkward.tables()["game_pages"]
    }
    stored_pages = collect_records(warehouse.table("game_pages").read())
    assert all(
        page["html"] == html_by_page_id[page["page_id"]] for page in stored_pages
    )


def test_builds_game_log_from_html_directory(spark, awkward_dir, tmp_path):
    for page in plain_pages.saved(awkward_dir, "game_pages"):
        path = Path(tmp_path, "game_pages", f"{page['page_id']:03}", page["name"])
        path.parent.mkdir(parents=True)
        path.write_bytes((page["html"] or "").encode())
    expected = plain_pages.build_game_log(awkward_dir)
    assert_same_rows(pages.build_game_log(spark, str(tmp_path)), expected)


def test_feed_rows_without_valid_result_are_quarantined(spark, awkward_dir, warehouse):
    results_df = feed.feed_game_results(spark, awkward_dir, warehouse.root)
    valid_ids = {row["game_id"] for row in collect_records(results_df)}
    feed.feed_game_log(spark, awkward_dir, warehouse.root)
    for name in ("line_scores", "box_lines"):
        quarantined = collect_records(warehouse.quarantine(name).read())
        invalid_ids = [
            row["game_id"]
            for row in awkward.tables()[name]
            if row["game_id"] not in valid_ids
        ]
        assert sorted(row["game_id"] for row in quarantined) == sorted(invalid_ids)
        assert {row["reason"] for row in quarantined} == {
            "bad_date",
            "no_sound_line_score",
        }


def test_checks_and_holdout_write_all_game_log_columns(spark, awkward_dir, warehouse):
    violations_df = quality.game_log_checks(spark, awkward_dir, warehouse.root)
    split_df = evaluation.last_game_holdout(spark, awkward_dir, warehouse.root)
    expected_counts = {
        "quarantine/player_games": violations_df.count(),
        "holdout/history": split_df.filter("role = 'history'").count(),
        "holdout/last_games": split_df.select("player_name").distinct().count(),
    }
    for name, row_count in expected_counts.items():
        stored_df = warehouse.table(name).read()
        assert (stored_df.columns[:-1], stored_df.count()) == (
            INPUT_SCHEMAS["player_games"].names,
            row_count,
        )


def test_game_log_upsert_is_idempotent(spark, awkward_dir, output_dir, stopped_at):
    with stopped_at("merged_game_log/000002"):
        merges.game_log_upsert(spark, awkward_dir, output_dir)
    for _ in range(2):
        merged_df = merges.game_log_upsert(spark, awkward_dir, output_dir)
        assert_same_rows(
            merged_df, run_reference_sql(awkward_dir, "game_log_upsert").to_pylist()
        )


def test_roster_merge_is_idempotent(spark, awkward_dir, warehouse):
    roster_diff = map(dict.values, plain_pages.roster_merge(awkward_dir))
    expected = [
        {
            "team": team,
            "player": player,
            "pos": old_pos if change == "kept" else new_pos,
        }
        for team, player, old_pos, new_pos, change in roster_diff
        if change != "removed"
    ]
    for change_types in (
        {"added", "changed", "removed", "same", "kept"},
        {"same", "kept"},
    ):
        changes = collect_records(
            merges.roster_merge(spark, awkward_dir, warehouse.root)
        )
        assert {row["change"] for row in changes} == change_types
        assert_same_rows(warehouse.table("player_list").read(), expected)


def test_row_ids_are_unique_across_feed_batches(spark, tmp_path, output_dir):
    lines = awkward.tables()["box_lines"]
    game_ids = sorted({line["game_id"] for line in lines})
    for batch_index in (0, 1):
        batch = [line for line in lines if line["game_id"] in game_ids[batch_index::2]]
        data_dir = write_tables_with_overrides(
            tmp_path / str(batch_index), box_lines=batch
        )
        row_ids = [
            row["row_id"]
            for row in collect_records(
                merges.game_log_upsert(spark, data_dir, output_dir)
            )
        ]
    assert (
        len(set(row_ids))
        == len(
            run_reference_sql(
                write_tables_with_overrides(tmp_path / "all"), "game_log_upsert"
            )
        )
        == len(row_ids)
    )


def test_injury_history_resumes_and_is_idempotent(
    spark, awkward_dir, output_dir, stopped_at
):
    expected = run_reference_sql(awkward_dir, "injury_history").to_pylist()
    with stopped_at("load-2"):
        merges.injury_history(spark, awkward_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            merges.injury_history(spark, awkward_dir, output_dir), expected
        )


def test_overlapping_and_extended_snapshot_batches_match_full_rebuild(
    spark, tmp_path, output_dir
):
    snapshots = awkward.tables()["injury_reports"]
    for start, end in ((0, 30), (20, 50), (0, len(snapshots))):
        batch_dir = write_tables(
            tmp_path / f"delivery-{end}", injury_reports=snapshots[start:end]
        )
        cumulative_dir = write_tables(
            tmp_path / f"so-far-{end}", injury_reports=snapshots[:end]
        )
        history_df = merges.injury_history(spark, batch_dir, output_dir)
        assert_same_rows(
            history_df, run_reference_sql(cumulative_dir, "injury_history").to_pylist()
        )


def test_incremental_projections_handle_all_change_types(
    spark, awkward_dir, tmp_path, output_dir
):
    games = awkward.tables()["player_games"]
    roster = awkward.tables()["rosters"]

    def is_in_later_batch(game):
        is_last_day_remainder = (
            game["game_date"] == awkward.LAST_DAY and game["team"] == "BEE"
        )
        is_late_arriving = (
            game["player_name"] == "Ant Player1" and game["game_date"].day < 5
        )
        return is_last_day_remainder or is_late_arriving

    initial_dir = write_tables_with_overrides(
        tmp_path,
        player_games=[
            game | {"fantasy_plus": 0} if game["player_name"] == "Played 4" else game
            for game in games
            if not is_in_later_batch(game)
        ],
        rosters=[
            row | {"roster_id": -1} if row["player"] == "Played 5" else row
            for row in roster
        ],
    )
    merges.projections_incremental(spark, initial_dir, output_dir)
    stored_df = merges.projections_incremental(spark, awkward_dir, output_dir)
    assert_same_rows(
        stored_df.drop("action"), plain_models.fantasy_projections(awkward_dir)
    )
    actions = dict(stored_df.select("player", "action").collect())
    names = ("Ant Player1", "Played 4", "Played 5", "Played 6")
    assert [actions[name] for name in names] == [
        "updated",
        "updated",
        "inserted",
        "kept",
    ]


def test_season_backfill_preserves_other_seasons(
    spark, awkward_dir, empty_dir, warehouse
):
    expected = plain_pages.season_backfill(awkward_dir)
    downloads.season_backfill(spark, awkward_dir, warehouse.root)
    rerun_df = downloads.season_backfill(
        spark, awkward_dir, warehouse.root, seasons=[2023]
    )
    assert_same_rows(rerun_df, expected)
    remaining_df = downloads.season_backfill(
        spark, empty_dir, warehouse.root, seasons=[2023]
    )
    assert_same_rows(remaining_df, [row for row in expected if row["season"] == 2024])
    assert {
        row["page_id"]
        for row in collect_records(warehouse.quarantine("seasons").read())
    } == {2, 3}


def test_small_shortlist_does_not_change_backtest_results(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(defence, "ROWS_PER_DATE", 5)
    games_df, roster_df = map(
        Inputs(spark, awkward_dir).table, ("player_games", "rosters")
    )
    replay = backtest.Replay(games_df, backtest.get_month_end_dates(games_df))
    expected = collect_records(replay.impact(roster_df))
    monkeypatch.setattr(backtest, "SHORTLIST_ROWS", 7)
    assert_same_rows(replay.impact(roster_df), expected)


@pytest.mark.parametrize("buckets", [1, 2, 2**16])
def test_last_games_per_opponent_handles_duplicates_and_nulls(
    spark, monkeypatch, buckets
):
    monkeypatch.setattr(defence, "OPPONENT_BUCKETS", buckets)

    def make_row(opponent, day, game_id):
        return dict(
            opponent=opponent, game_date=day and date(2024, 1, day), game_id=game_id
        )

    expected = [
        make_row("A", 9, "c"),
        make_row("A", 9, "c"),
        make_row("A", 9, "b"),
        make_row("B", 1, "a"),
    ]
    excluded = [
        make_row("A", 9, "a"),
        make_row("A", 2, "z"),
        make_row("B", None, "b"),
        make_row(None, 9, "a"),
    ]
    # A game with a null game_id counts towards the limit, but its rows are not returned.
    expected += [make_row("C", 5, "a"), make_row("", 3, "")]
    excluded += [
        make_row("C", 6, None),
        make_row("C", 4, "b"),
        make_row("D", None, "a"),
    ]
    games_df = make_dataframe(spark, expected + excluded)
    assert_same_rows(defence.get_last_games_per_opponent(games_df, 2), expected)
    assert defence.get_last_games_per_opponent(games_df.limit(0), 2).collect() == []


def test_last_ten_games_includes_duplicates_and_nulls(spark, tmp_path):
    def make_row(name, row_id, day):
        return dict(
            player_name=name, row_id=row_id, game_date=day and date(2024, 1, day)
        )

    games = [
        make_row(name, day, day) for name in ("A", None) for day in (*range(1, 13), 12)
    ]
    games += [make_row("A", 99, None), make_row("", 2, None), make_row("", 1, 1)]
    actual = collect_records(
        last_ten_games(spark, write_tables(tmp_path, player_games=games))
    )
    latest_ids = [12, 12, 11, 10, 9, 8, 7, 6, 5, 4]
    assert len(actual) == 22
    assert {
        (game["player_name"], game["recency"]): game["row_id"] for game in actual
    } == {
        (name, recency): row_id
        for name, row_ids in {"A": latest_ids, None: latest_ids, "": [1, 2]}.items()
        for recency, row_id in enumerate(row_ids, 1)
    }


def test_debut_player_can_be_top_scorer_but_cannot_be_picked(spark, tmp_path):
    scores = {1: dict(Al=30, Bo=20, Cy=10), 2: dict(Al=5, Bo=25, Cy=15, New=40)}
    lines = [
        (date(2024, 1, day), *line) for day in scores for line in scores[day].items()
    ]
    games = [
        dict(zip(("game_date", "player_name", "fantasy"), line), row_id=row_id)
        for row_id, line in enumerate(lines)
    ]
    result_df = evaluation.backtest_top_picks(
        spark, write_tables(tmp_path, player_games=games), picks_per_date=2
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [
        (0, 0, None, 25.0),
        (2, 1, 15.0, 32.5),
    ]


def test_incremental_projections_upsert_only_players_with_new_games(
    spark, awkward_dir, warehouse
):
    expected = list(plain_models.projections_incremental(awkward_dir))
    for _ in range(2):
        stored_df = merges.projections_incremental(spark, awkward_dir, warehouse.root)
        assert_same_rows(stored_df, expected)
    _, *upserts = warehouse.table("incremental_projections").commits()
    row_counts = [spark.read.parquet(commit.folder).count() for commit in upserts]
    assert row_counts == [sum(row["action"] != "kept" for row in expected), 0]


def test_evaluation_history_appends_only_missing_months(
    spark, awkward_dir, warehouse, tmp_path
):
    games = [
        game
        for game in awkward.tables()["player_games"]
        if game["game_date"].month != 10
    ]
    initial_dir = write_tables_with_overrides(tmp_path / "earlier", player_games=games)
    for data_dir in (initial_dir, awkward_dir, awkward_dir):
        evaluation.evaluation_history(spark, data_dir, warehouse.root)
    log_table = warehouse.table("evaluation_log")
    assert len(log_table.commits()) == 2
    assert_same_rows(log_table.read(), plain_models.evaluation_history(awkward_dir))


def test_kpi_refresh_writes_nothing_when_input_columns_are_missing(
    spark, tmp_path, warehouse
):
    data_dir = write_tables_with_overrides(tmp_path / "data")
    Path(data_dir, "rosters.parquet").write_bytes(
        Path(data_dir, "teams.parquet").read_bytes()
    )
    with pytest.raises(ValueError, match="roster_id"):
        dashboard.kpi_refresh(spark, data_dir, warehouse.root)
    assert not any(warehouse.table(name).begun() for name in dashboard.KPI_TABLES)


def test_resumed_full_refresh_skips_completed_steps(
    spark, awkward_dir, warehouse, stopped_at
):
    with stopped_at("stat_projections"):
        runs.full_refresh(spark, awkward_dir, warehouse.root)
    metrics_df = runs.full_refresh(spark, awkward_dir, warehouse.root)
    assert_same_rows(metrics_df, plain_models.full_refresh(awkward_dir))

    for name in ("player_games", "calendar", "rosters", "injuries", "evaluation_log"):
        assert len(warehouse.table(name).commits()) == 1
    assert all(warehouse.table(name).read().count() for name in dashboard.KPI_TABLES)
    game_log = plain_pages.build_game_log(awkward_dir)
    roster = plain_pages.build_roster(awkward_dir)
    expected_score = plain_models.backtest_score(
        plain_models.numbered(game_log, ["game_id", "team"], "row_id"),
        plain_models.numbered(roster, ["team", "pos"], "roster_id"),
    )
    assert_same_rows(warehouse.table("evaluation_log").read(), [expected_score])

    audit = plain_pages.game_page_audit(awkward_dir)
    expected_rejections = {
        "game_pages": {
            row["page_id"]: row["status"] for row in audit if row["status"] != "ok"
        },
        "schedule_pages": {2: "misaligned_cells", 3: "misaligned_cells"},
        "team_pages": {3: "no_roster", 5: "no_roster"},
    }
    for name, reasons in expected_rejections.items():
        quarantined = collect_records(warehouse.quarantine(name).read())
        html_by_page_id = {
            page["page_id"]: page["html"] for page in awkward.tables()[name]
        }
        assert {page["page_id"]: page["status"] for page in quarantined} == reasons
        assert all(
            page["html"] == html_by_page_id[page["page_id"]] for page in quarantined
        )


def test_daily_run_continues_after_failure_and_logs_once(
    spark, tmp_path, warehouse, stopped_at
):
    data_dir = write_tables_with_overrides(tmp_path / "data")
    Path(data_dir, "season_pages.parquet").write_text(
        "made up for the test: not Parquet"
    )
    with stopped_at("daily_run-1-backtest_mae"):
        runs.daily_run(spark, data_dir, warehouse.root)
    stages = (
        runs.daily_run(spark, data_dir, warehouse.root).orderBy("stage_no").collect()
    )

    assert [row.status for row in stages] == ["failed", "ok", "ok"]
    assert [row.n_items is None for row in stages] == [True, False, False]
    assert (
        "season_pages"
        in warehouse.table("run_log").read().filter("stage_no = 1").first().error
    )
    assert len(warehouse.table("game_fetch_list").commits()) == 1
    assert warehouse.table("evaluation_log").read().count() == 1
    runs.daily_run(spark, data_dir, warehouse.root)
    assert warehouse.table("evaluation_log").read().count() == 2


def test_consolidated_game_log_is_readable_by_downstream_jobs(
    spark, awkward_dir, output_dir
):
    merges.consolidated_game_log(spark, awkward_dir, output_dir)
    row_ids = [
        row["row_id"]
        for row in collect_records(Inputs(spark, output_dir).table("player_games"))
    ]
    assert len(set(row_ids) - {None}) == len(
        plain_models.consolidated_game_log(awkward_dir)
    )


def test_large_dashboard_sheet_is_split_across_files_without_losing_rows(
    spark, awkward_dir, output_dir, monkeypatch
):
    def make_large_single_partition_log(games_df):
        return spark.range(150_000, numPartitions=1).crossJoin(
            broadcast(games_df.limit(1))
        )

    monkeypatch.setattr(dashboard, "spread", make_large_single_partition_log)
    manifest = dashboard.dashboard_sheets(spark, awkward_dir, output_dir).collect()
    assert {row.sheet: row.n_rows for row in manifest}["player_games"] == 150_000
    row_counts = []
    for path in Path(output_dir).glob("sheets/dashboard/player_games/*/*.csv"):
        with path.open(newline="") as file:
            header, *lines = csv.reader(file)
        assert header == list(HEADINGS["player_games"].values())
        row_counts.append(len(lines))
    assert sorted(row_counts) == [50_000, 100_000]


def test_dashboard_sheets_are_derived_from_same_roster(
    spark, awkward_dir, tmp_path, output_dir
):
    manifest = dashboard.dashboard_sheets(spark, awkward_dir, output_dir).collect()
    roster = list(plain_pages.build_roster(awkward_dir))
    roster_with_ids = plain_models.numbered(roster, ["team", "pos"], "roster_id")
    reference_dir = write_tables_with_overrides(
        tmp_path / "expected", rosters=roster_with_ids
    )
    expected = {
        "player_games": awkward.tables()["player_games"],
        "calendar": list(plain_pages.build_calendar(awkward_dir)),
        "rosters": roster,
        "injuries": list(plain_pages.build_injuries(awkward_dir)),
        "player_deviations": run_reference_sql(
            reference_dir, "player_deviations"
        ).to_pylist(),
        "fantasy_projections": list(plain_models.fantasy_projections(reference_dir)),
        "stat_projections": list(plain_models.stat_projections(reference_dir)),
        "team_impact": run_reference_sql(reference_dir, "team_impact").to_pylist(),
        "evaluation_log": plain_models.backtest_mae(reference_dir),
    }
    assert {row.sheet: row.n_rows for row in manifest} == {
        name: len(rows) for name, rows in expected.items()
    }
    assert {row.sheet: row.headings for row in manifest}[
        "calendar"
    ] == "Date,Away,Home,Arena"

    def normalize_cell(value):
        text = "" if value is None else str(value)
        return (
            f"{float(text) + 1e-9:.6f}"
            if re.fullmatch(r"-?[\d.]+([eE]-?\d+)?", text)
            else text
        )

    for name, rows in expected.items():
        actual = []
        for path in Path(output_dir).glob(f"sheets/dashboard/{name}/*/*.csv"):
            with path.open(newline="") as file:
                header, *lines = csv.reader(file)
            assert header == list(HEADINGS[name].values())
            actual += [list(map(normalize_cell, line)) for line in lines]
        assert sorted(actual) == sorted(
            [normalize_cell(row.get(column)) for column in HEADINGS[name]]
            for row in rows
        )
