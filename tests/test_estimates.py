"""Test the error bounds and invariants of jobs that produce approximate results."""

import math
import os
from collections import defaultdict
from statistics import fmean

from rimcast.jobs import feed, models, players, teams
from rimcast.plans import defence
from tests.support import awkward, plain_models
from tests.support.data import (
    assert_same_rows,
    collect_records,
    rows_of,
    run_reference_sql,
    write_tables,
)


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    careers = plain_models.group_careers(rows_of(data_dir, "player_games"))
    estimates = collect_records(players.approx_fantasy_quantiles(spark, data_dir))
    actual = {row["player_name"]: row for row in estimates}
    assert actual.keys() == {name for name, games in careers.items() if len(games) >= 3}
    for name, row in actual.items():
        scores = sorted(game["fantasy"] for game in careers[name])
        assert row["n_games"] == len(scores)
        for percentile in (10, 50, 90):
            min_rank, max_rank = (
                (percentile + tolerance) * len(scores) / 100 for tolerance in (-1, 1)
            )
            assert (
                row[f"p{percentile}"]
                in scores[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank) + 1]
            )


def test_distinct_players_are_counted_at_four_grouping_levels(spark, data_dir):
    groups = defaultdict(list)
    for game in rows_of(data_dir, "player_games"):
        if (game["mp"] or 0) >= 25:
            groups["season_opponent", game["season"], game["opponent"]].append(
                game["player_name"]
            )
            groups["season", game["season"], None].append(game["player_name"])
            groups["opponent", None, game["opponent"]].append(game["player_name"])
            groups["all", None, None].append(game["player_name"])
    actual = {
        row[:3]: row for row in teams.approx_distinct_players(spark, data_dir).collect()
    }
    assert actual.keys() == groups.keys()
    for key, names in groups.items():
        assert actual[key].n_rows == len(names)
        assert abs(actual[key].n_players - len(set(names))) <= 0.05 * len(set(names))


def test_large_distinct_count_is_within_tolerance_and_ignores_duplicates(spark):
    games_df = spark.range(150_000).selectExpr(
        "string(id) AS player_name",
        "2024 AS season",
        "string(id % 3) AS opponent",
        "30d AS mp",
    )
    counts, counts_with_duplicates = (
        {row[:3]: row.n_players for row in defence.compute_sample_sizes(df).collect()}
        for df in (games_df.coalesce(1), games_df.union(games_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert abs(counts["all", None, None] - 150_000) < 0.03 * 150_000


def test_transliteration_matches_accent_stripped_name_or_alias(spark, data_dir):
    actual = {
        row["raw_name"]: row
        for row in collect_records(feed.transliterate_names(spark, data_dir))
    }
    assert all(row["ascii_name"].isascii() for row in actual.values())
    alias_tables = (
        rows_of(data_dir, name) for name in ("name_aliases", "native_aliases")
    )
    canonical_names = {row["log_name"] for rows in alias_tables for row in rows}
    for expected in run_reference_sql(data_dir, "name_spellings").to_pylist():
        row = actual[expected["raw_name"]]
        assert (
            row["ascii_name"]
            in {"alias": canonical_names, "letters": {expected["plain_name"]}}[
                row["method"]
            ]
        )


def test_aliases_override_transliteration_and_fallbacks_are_flagged(spark, tmp_path):
    expected = {
        "姚明": ("Yao Ming", 2, 2, "alias"),
        "Yao Ming": ("Yao Ming", 1, 2, "letters"),
        "王": ("u738b", 1, 1, "fallback"),
        "わた Jr.": ("wata Jr.", 1, 1, "fallback"),
        "СЕРГЕИ\u0306\xa0Ким ": ("Sergey Kim", 1, 1, "alias"),
        "Йован Ćosić": ("Iovan Cosic", 1, 1, "letters"),
        "Лука": ("Lukas", 1, 1, "alias"),
    }
    aliases = [
        ("姚明", "Old Entry"),
        ("姚明", "Yao Ming"),
        ("Сергей Ким", "Sergey Kim"),
    ]
    data_dir = write_tables(
        tmp_path,
        native_names=[dict(player_name=name) for name in [*expected, "姚明", None]],
        native_aliases=[
            dict(alias_id=i, native_name=native_name, log_name=log_name)
            for i, (native_name, log_name) in enumerate(aliases)
        ],
        name_aliases=[dict(roster_name="Luka", log_name="Lukas")],
    )
    assert {
        row[0]: row[1:] for row in feed.transliterate_names(spark, data_dir).collect()
    } == expected


def test_every_player_with_history_gets_a_forecast(spark, data_dir):
    careers = plain_models.group_careers(
        plain_models.filter_played_games(rows_of(data_dir, "player_games"))
    )
    forecasts = collect_records(models.next_game_forecast(spark, data_dir))
    assert all(math.isfinite(row.pop("forecast")) for row in forecasts)
    expected = [
        dict(
            player_name=name,
            row_id=target_game["row_id"],
            actual=target_game["fantasy"],
        )
        | dict(baseline=fmean(game["fantasy"] for game in history))
        for name, (*history, target_game) in careers.items()
        if history
    ]
    assert_same_rows(forecasts, expected)


def test_forecast_outperforms_mean_baseline_on_holdout_games(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    forecasts = collect_records(models.next_game_forecast(spark, data_dir))
    forecast_mae, baseline_mae = (
        fmean(abs(row[column] - row["actual"]) for row in forecasts)
        for column in ("forecast", "baseline")
    )
    assert forecast_mae < baseline_mae


def test_forecast_has_no_target_leakage(spark, awkward_dir, tmp_path):
    games = awkward.tables()["player_games"]
    for *_, target_game in plain_models.group_careers(
        plain_models.filter_played_games(games)
    ).values():
        target_game.update(fantasy=500, mp=1.0, pts=99, away_score=0)
    before, after = (
        dict(
            models.next_game_forecast(spark, data_dir)
            .select("row_id", "forecast")
            .collect()
        )
        for data_dir in (awkward_dir, write_tables(tmp_path, player_games=games))
    )
    assert before == after
