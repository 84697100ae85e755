"""Tests for the command-line interface."""

from datetime import date

from rimcast import cli
from rimcast.sources.tables import Warehouse
from tests.support.data import assert_same_rows, run_reference_sql


def parse_options(*arguments):
    options = vars(cli.build_parser().parse_args(arguments))
    del options["show"]
    return options


def test_keyword_parameters_become_typed_options():
    options = parse_options(
        "injury_history", "--data=in", "--output=out", "--backfill-before=2024-01-05"
    )
    assert options.pop("job").__name__ == "injury_history"
    assert options == dict(
        data_dir="in", output_dir="out", backfill_before=date(2024, 1, 5)
    )
    options = parse_options(
        "season_backfill", "--data=in", "--output=out", "--seasons", "2021", "2022"
    )
    assert options["seasons"] == [2021, 2022]


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())


def test_results_are_written_to_table_named_after_job(spark, awkward_dir, output_dir):
    for name in (
        "score_reconciliation",
        "team_fetch_list",
        "feed_game_results",
        "feed_game_log",
    ):
        cli.run(
            spark, **parse_options(name, "--data", awkward_dir, "--output", output_dir)
        )
        output_df = Warehouse(spark, output_dir).table(name).read()
        assert_same_rows(output_df, run_reference_sql(awkward_dir, name).to_pylist())
