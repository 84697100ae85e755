"""Compare every job that has an exact result with its reference SQL or Python implementation."""

import pytest

from rimcast import statements
from rimcast.cli import discover_jobs
from rimcast.operators import least_squares, sequences
from tests.support import plain_models, plain_pages
from tests.support.data import assert_same_rows, run_reference_sql

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (plain_pages, plain_models)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.mark.parametrize("name", statements.load())
def test_job_matches_reference_sql(spark, data_dir, name):
    result = JOBS[name](spark, data_dir).toArrow()
    expected = run_reference_sql(data_dir, name)
    assert [(c.name, c.type) for c in result.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir), REFERENCE_IMPLEMENTATIONS[name](data_dir)
    )


@pytest.mark.parametrize(
    "name", ["backtest_mae", "model_holdout_errors", "position_points_model"]
)
def test_skew_handling_for_long_careers_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sequences, "FREQUENT_ROWS", 16)
    monkeypatch.setattr(least_squares, "EXACT_ROWS", 18)
    assert_same_rows(
        JOBS[name](spark, awkward_dir), REFERENCE_IMPLEMENTATIONS[name](awkward_dir)
    )
