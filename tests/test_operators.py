"""Tests for generic operators against brute-force results, including the hot-key code paths."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, lit, spark_partition_id

from rimcast.operators import holdout, joins, least_squares, sequences
from rimcast.operators.components import find_component_roots
from rimcast.operators.joins import lookup_join
from rimcast.operators.least_squares import (
    LinearModel,
    with_anchors,
    with_training_terms,
)
from rimcast.operators.ranking import with_consecutive_ids, with_ordered_ids
from rimcast.operators.sequences import KeyedSequences
from tests.support.data import assert_same_rows, make_dataframe, collect_records
from tests.support.plain_models import group_rows, held_out, mersenne_twister

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "limits",
    [{}, {"FREQUENT_ROWS": 16}, {"FREQUENT_ROWS": 16, "MAX_CUTS": 3}],
    ids=["uncut", "cut", "bounds reached"],
)
def test_sequences_are_exact_regardless_of_split_points(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(sequences, name, value)
    rng = random.Random(1)
    rows = [
        dict(
            key=key, day=rng.randint(0, 3), id=rng.getrandbits(62), x=rng.randint(-9, 9)
        )
        for key, size in dict(a=600, b=90, c=17, d=5, e=1).items()
        for _ in range(size)
    ]
    expected = []
    for group in group_rows(
        sorted(rows, key=lambda row: (row["day"], row["id"])), "key"
    ).values():
        xs = [row["x"] for row in group]
        expected += [
            dict(
                id=row["id"],
                idx=i,
                n=len(xs),
                x_total=sum(xs[: i + 1]),
                seen=xs[:i][-10:],
            )
            for i, row in enumerate(group)
        ]

    numbered_df = KeyedSequences(
        make_dataframe(spark, rows), "key", ["day", "id"]
    ).numbered(
        ["x"],
        lambda window: {"seen": collect_list("x").over(window.rowsBetween(-10, -1))},
        10,
    )
    assert_same_rows(numbered_df.select(*expected[0]), expected)


def test_hot_key_on_single_date_is_split_across_partitions(spark, configure):
    configure(
        {**NO_BROADCAST, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    df = spark.range(400_000).selectExpr(
        "id", "if(id % 4 = 0, id % 999, -1) AS key", "1 AS day"
    )
    by_key = KeyedSequences(df, "key", ["day", "id"])
    joined_df = by_key.join(
        by_key.numbered(), df.groupBy("key").agg(count("*").alias("size"))
    )
    partition_counts = (
        joined_df.filter("n = size AND idx < n")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 400_000
    assert max(row["count"] for row in partition_counts) < 150_000


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark, configure):
    configure(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 9 = 0, id % 999, -1) AS key"
    )
    result_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.sum("id"), F.max("count")
    )
    assert tuple(result_df.collect()[0]) == (sum(range(100_000)), 88_888)
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_ordered_ids_increase_by_sort_key_then_remaining_columns(spark):
    expected = [(9, None), (None, "a"), (1, "a"), (2, "a"), (0, "b")]
    df = make_dataframe(spark, [dict(x=x, key=key) for x, key in reversed(expected)])
    actual = with_ordered_ids(df, ["key"], "id").collect()
    assert [
        tuple(row)[1:] for row in sorted(actual, key=lambda row: row.id)
    ] == expected


def test_reference_holdout_sampling_matches_documented_values():
    assert mersenne_twister(42).getrandbits(32) == 1608637542
    assert [held_out(n) for n in (1, 2, 3, 4, 5, 10)] == [
        set(),
        {1},
        {0},
        {1},
        {1},
        {1, 8},
    ]


@pytest.mark.parametrize("percent", [20, 15])
@pytest.mark.parametrize(
    "longest_in_task", [holdout.MAX_TASK_DRAW, 10], ids=["task", "joins"]
)
def test_holdout_rows_match_seeded_permutation(
    spark, monkeypatch, percent, longest_in_task
):
    monkeypatch.setattr(holdout, "MAX_TASK_DRAW", longest_in_task)
    monkeypatch.setattr(holdout, "BLOCK_SWAPS", 700)
    lengths = [1, 2, 3, 10, 11, 20, 100, 4096, 4097]
    expected = [
        dict(n=n, idx=i, held_out=i in held_out(n, percent))
        for n in lengths
        for i in range(n)
    ]
    positions_df = make_dataframe(spark, expected).drop("held_out")
    assert_same_rows(
        holdout.mark_held_out(positions_df, Fraction(percent, 100), lengths), expected
    )


@pytest.mark.parametrize("intercept", [True, False])
def test_least_squares_returns_minimum_norm_solution(spark, intercept):
    rng = np.random.default_rng(3)
    groups = {
        f"{n} rows": rng.integers(0, 4000, (n, 4)) / 100 for n in (1, 2, 3, 4, 5, 60)
    }
    groups["constant"] = groups["60 rows"] * [0, 1, 1, 1] + [35.12, 0, 0, 0]
    groups["collinear"] = groups["60 rows"][:, [0, 1, 1, 3]] * [1, 1, 2, 1]
    groups["copies"] = np.repeat(groups["1 rows"], 5000, axis=0)
    groups["nearly singular"] = np.array(
        [[30, 9, 4, 1], [20, 7, 3, 9], [10.01, 5, 2, 4], [7, 1, 8, 2]]
    )
    rows = [
        dict(zip("abcy", row), key=key)
        for key in groups
        for row in groups[key].tolist()
    ]

    model = LinearModel("y", ("a", "b", "c", "c"), intercept)
    terms_df = with_training_terms(make_dataframe(spark, rows), [model])
    sums_df = terms_df.groupBy("key").agg(model.sums().alias("s"))
    fits = dict(sums_df.select("key", model.fit("s")).collect())
    for key, data in groups.items():
        x, y = data[:, [0, 1, 2, 2]], data[:, 3]
        centre = x[0] + (x - x[0]).mean(axis=0) if intercept else np.zeros(4)
        slopes = np.linalg.lstsq(x - centre, y - y.mean() * intercept, rcond=1e-11)[0]
        expected_intercept = y.mean() * intercept - centre @ slopes
        rmse = np.sqrt(np.mean((expected_intercept + x @ slopes - y) ** 2))
        assert fits[key].n_train == len(data)
        assert fits[key].intercept == pytest.approx(
            expected_intercept, rel=1e-8, abs=1e-9
        )
        assert fits[key].slopes == pytest.approx(slopes, rel=1e-8, abs=1e-9)
        assert fits[key].rmse == pytest.approx(rmse, abs=1e-4)


@pytest.mark.parametrize("millions", [5, 30, 100])
def test_fit_is_accurate_with_few_distinct_rows_among_millions_of_duplicates(
    spark, millions
):
    df = spark.range(millions * 10**6).selectExpr(
        "if(id = 0, 35.13d, 35.12d) a", "if(id = 1, 3, 2) b"
    )
    model = LinearModel("y", ("a", "b"))
    terms_df = with_training_terms(
        df.selectExpr("*", "2 * a - 3 * b + 1 AS y"), [model]
    )
    fit = terms_df.agg(model.sums().alias("s")).select(model.fit("s")).first()[0]
    assert [fit.intercept, *fit.slopes] == pytest.approx([1, 2, -3], rel=1e-9)


def test_anchors_prevent_precision_loss_in_large_sums(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "EXACT_ROWS", 1000)
    model = LinearModel("y", ("a", "b"))
    df = spark.range(300_000).selectExpr(
        "if(id < 5, 2, id % 2) key",
        "if(id = 7, 90000.13d, 90000.12d) a",
        "if(id IN (1, 9), 3, 2) b",
    )
    df = df.selectExpr("*", "round(2 * a - 3 * b + 1, 2) AS y")
    terms_df = with_training_terms(with_anchors(df, df, "key", [model]), [model])
    sums_df = terms_df.groupBy("key").agg(
        model.sums().alias("sums"), lit(0).alias("all")
    )
    for group_df in (sums_df.filter("key = 1"), model.pooled(sums_df, "all")):
        fit = group_df.select(model.fit("sums")).first()[0]
        assert [fit.intercept, *fit.slopes] == pytest.approx([1, 2, -3], rel=1e-6)


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_ROWS, 8], ids=["broadcast", "sieve"]
)
def test_membership_flag_marks_exactly_the_matching_ids(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    actual = joins.with_membership_flag(
        spark.range(2000), spark.range(0, 3000, 7), "listed"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (row_id, row_id % 7 == 0) for row_id in range(2000)
    ]


def test_consecutive_ids_have_no_gaps_between_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = with_consecutive_ids(
        spark.range(500).selectExpr("-id AS x"), ["x"], "id", first=7
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(range(-499, 1), start=7)
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 260)
    chain = nodes[:150]
    star = nodes[150:258]
    pair = nodes[258:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        pair,
        pair[::-1],
    ]
    roots_df = find_component_roots(
        make_dataframe(spark, [dict(a=a, b=b) for a, b in edges]), "a", "b"
    )
    assert {row["node"]: row["root"] for row in collect_records(roots_df)} == {
        node: min(component)
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    }


def test_groups_in_one_partition_are_solved_in_bounded_batches(spark, monkeypatch):
    original_solve = least_squares._solve

    def solve_with_batch_limit(moments, *args):
        if len(moments) > 1000:
            raise MemoryError(f"{len(moments)} groups are solved at once.")
        return original_solve(moments, *args)

    monkeypatch.setattr(least_squares, "_solve", solve_with_batch_limit)
    model = least_squares.LinearModel("y", ("x",))
    df = spark.range(9000).coalesce(1).selectExpr("id div 3 AS key", "id % 3 AS x")
    terms_df = least_squares.with_training_terms(
        df.withColumn("y", df.key * df.x), [model]
    )
    fits_df = (
        terms_df.groupBy("key")
        .agg(model.sums().alias("sums"))
        .select("key", model.fit("sums"))
    )
    slopes = {key: fit.slopes[0] for key, fit in fits_df.collect()}
    assert slopes == pytest.approx({key: key for key in range(3000)})
