"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rimcast.cli import discover_jobs
from rimcast.jobs import downloads, evaluation, models, outlook, pages, players, teams
from rimcast.operators import sequences
from rimcast.plans import defence


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_plan_nodes(df, node_name):
    """Return the physical plan nodes with the given name."""
    stack = [df._jdf.queryExecution().executedPlan()]
    matches = []
    while stack:
        node = stack.pop()
        if node.nodeName().strip() == node_name:
            matches.append(node)
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return matches


def find_shuffles(df):
    """Return the plan string and column names of each shuffle in the physical plan."""
    exchanges = find_plan_nodes(df, "Exchange")
    return [(node.toString(), set(node.schema().fieldNames())) for node in exchanges]


@pytest.fixture
def shuffles(configure, monkeypatch):
    """Record the shuffles of every Parquet write, with auto-broadcast joins and AQE disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    recorded_shuffles = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        recorded_shuffles.extend(find_shuffles(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "backtest_baselines",
        "backtest_player_errors",
        "next_game_projections",
        "schedule_coverage",
        "team_impact_last_12",
        "unmatched_names",
    ],
)
def test_plan_avoids_cross_joins_and_single_partition_sorts(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sequences, "FREQUENT_ROWS", 100)
    plan = get_executed_plan(discover_jobs()[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert all(
        "Aggregate" in child for child in re.findall(r"SinglePartition.*\n(.*)", plan)
    )


def test_ratings_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_executed_plan(teams.approx_distinct_players(spark, awkward_dir))
    assert "GreaterThanOrEqual(mp,25.0)" in plan
    assert "struct<player_name:string,mp:double,opponent:string,season:int>" in plan


def test_last_ten_games_applies_window_limit_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(players.last_ten_games(spark, awkward_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_last_ten_games_shuffles_once_with_repetitive_columns_adjacent(
    spark, awkward_dir, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    recent_df = players.last_ten_games(spark, awkward_dir)
    [shuffle] = find_plan_nodes(recent_df, "Exchange")
    columns = list(shuffle.schema().fieldNames())
    assert columns[-4:] == ["game_date", "game_id", "opponent", "player_name"]
    assert {*columns, "recency"} == set(recent_df.columns)
    assert len(find_plan_nodes(recent_df, "Scan parquet")) == 1


@pytest.mark.parametrize(("buckets", "days_apart"), [(2**16, 100), (4, 0)])
def test_last_games_per_opponent_filters_older_games_before_shuffle(
    spark, configure, monkeypatch, tmp_path, buckets, days_apart
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(defence, "OPPONENT_BUCKETS", buckets)
    spark.range(20 * 50).selectExpr(
        "string(id % 20) AS opponent",
        f"date_add(DATE '2000-01-01', int(id % 20 * {days_apart} + id div 20)) AS game_date",
        "string(id) AS game_id",
        "id AS fantasy",
    ).write.parquet(str(tmp_path / "log"))
    recent_df = defence.get_last_games_per_opponent(
        spark.read.parquet(str(tmp_path / "log")), 12
    )
    assert len(recent_df.collect()) == 20 * 12
    [log_shuffle] = (
        node
        for node in find_plan_nodes(recent_df, "Exchange")
        if "fantasy" in node.schema().fieldNames()
    )
    assert log_shuffle.metrics().apply("shuffleRecordsWritten").value() == 20 * 12
    [cutoff_broadcast] = find_plan_nodes(recent_df, "BroadcastExchange")
    assert cutoff_broadcast.metrics().apply("numOutputRows").value() <= buckets
    assert len(find_plan_nodes(recent_df, "Scan parquet")) == 2


def test_projection_models_share_one_game_log_scan(spark, awkward_dir):
    plan = get_executed_plan(models.blended_projections(spark, awkward_dir))
    assert len(re.findall(r"FileScan parquet \[row_id", plan)) == 1
    assert len(re.findall(r"ArrowEvalPython \[solve_least_squares", plan)) == 1


def test_name_normalization_udf_is_evaluated_once(spark, awkward_dir):
    assert (
        get_executed_plan(outlook.roster_availability(spark, awkward_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_directory_input_shuffles_game_log_once_and_never_html(
    spark, tmp_path, shuffles, monkeypatch
):
    # Skip the repartition, which only applies to inputs too small to use all cores.
    monkeypatch.setattr(pages, "spread", lambda df: df)
    (tmp_path / "game_pages").mkdir()
    (tmp_path / "game_pages/202401010BEE.html").write_text("<p>")
    (tmp_path / "game_pages/202401020BEE.html").touch()
    pages.build_game_log(spark, str(tmp_path))
    assert not any({"html", "content"} & columns for _, columns in shuffles)
    assert sum("fantasy" in columns for _, columns in shuffles) == 1
    audit = pages.game_page_audit(spark, str(tmp_path)).orderBy("file_name").collect()
    assert [row.status for row in audit] == ["no_line_score", "empty"]


def test_landing_does_not_shuffle_html(spark, awkward_dir, shuffles):
    downloads.land_game_pages(spark, awkward_dir)
    assert shuffles and not any(
        "html" in columns or "min_by" in plan for plan, columns in shuffles
    )


def test_backtest_does_not_shuffle_game_log_by_row_id(spark, awkward_dir, shuffles):
    evaluation.backtest_mae(spark, awkward_dir)
    assert shuffles and not any(
        "hashpartitioning(row_id" in plan for plan, _ in shuffles
    )


def test_absence_effects_shuffle_game_log_once_and_never_player_pairs(
    spark, awkward_dir, shuffles
):
    effects_df = players.teammate_absence_effects(spark, awkward_dir)
    shuffled_columns = [columns for _, columns in shuffles + find_shuffles(effects_df)]
    assert sum("game_id" in columns for columns in shuffled_columns) == 1
    assert not any({"player", "teammate"} <= columns for columns in shuffled_columns)


@pytest.mark.parametrize("job", [players.rolling_form, models.blended_projections])
def test_hot_player_key_does_not_add_game_log_scan(
    spark, awkward_dir, monkeypatch, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(sequences, "FREQUENT_ROWS", 100)
    plan = get_executed_plan(job(spark, awkward_dir))
    assert "_cuts" in plan and plan.count("player_games.parquet") == 1
