"""Test mixing targets against iterative budget redistribution, and verify sampling guarantees."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from rimcast.llm.mixing import mix_sources, build_mixing_plan
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


def redistribute_budget(sizes, weights, budget, max_epochs=3):
    capped = set()
    while True:
        remaining = budget - sum(max_epochs * sizes[name] for name in capped)
        scale = remaining / (
            sum(weights[name] for name in sizes if name not in capped) or 1
        )
        over_cap = {
            name for name in sizes if scale * weights[name] > max_epochs * sizes[name]
        } - capped
        if not over_cap:
            return {
                n: max_epochs * sizes[n] if n in capped else scale * weights[n]
                for n in sizes
            }
        capped |= over_cap


def make_skewed_rows():
    rng = Random(5)
    counts = {"web": 300, "Zine": 4, "news": 40, "é": 90, None: 25}
    sources = [source for source in counts for _ in range(counts[source])]
    rows = [
        (n, generate_text(n, rng.randint(1, 60)), "en", source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (-1, None, "en", "void"),
        *(row for row in make_edge_case_rows() if row[3] != "books"),
    ]


def compute_source_sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    return sizes


@pytest.mark.parametrize(
    ("weights", "share"),
    [((1, 2, 3), 1.0), ({"web": 1, None: 5, "é": 2}, 0.6), ((1,), 9.0)],
)
def test_sources_reach_targets_with_full_epochs_and_one_partial_epoch(
    spark, weights, share
):
    sizes = compute_source_sizes(make_skewed_rows())
    names = [*sorted(sizes.keys() - {None}), None]
    if isinstance(weights, dict):
        source_weights = {name: weights.get(name, 0) for name in names}
    else:
        source_weights = {
            name: weights[i % len(weights)] for i, name in enumerate(names)
        }
    plan = build_mixing_plan(
        make_corpus(spark, make_skewed_rows()), weights, total_share=share
    ).collect()
    assert sum(row.copies for row in plan) == len(make_skewed_rows())
    for name, target in redistribute_budget(
        sizes, source_weights, share * sizes.total()
    ).items():
        source_rows = [row for row in plan if row.document.source == name]
        assert all(row.source_size == sizes[name] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        sampled_size = sum(row.size * row.copies * row.repeats for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size * row.copies for row in source_rows) / 2
        )
        epochs = int(target // (sizes[name] or 1))
        assert {row.repeats for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_allocates_budget_to_thousands_of_sources_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(2)
    names = [*sorted(f"host{i}" for i in range(3000)), None]
    sizes = {name: int(2 ** rng.uniform(0, 9)) for name in names}
    docs = make_corpus(
        spark, [(n, "word " * sizes[name], "en", name) for n, name in enumerate(names)]
    )
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    plan = build_mixing_plan(docs, (1, 2, 3), total_share=2.5)
    expected = redistribute_budget(sizes, weights, 2.5 * sum(sizes.values()))
    assert dict(
        collect_sorted_tuples(plan, "document.source", "target")
    ) == pytest.approx(expected)


@pytest.mark.parametrize("weights", [(), (1, -1), {"web": float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        build_mixing_plan(make_corpus(spark, []), weights)


def test_quality_weighted_inclusion_rates_match_exponential_key_sampling(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'web' AS source"
    )
    quality = col("doc_id") % 2 * 3.0 + 1
    plan = build_mixing_plan(docs, [1], total_share=0.4, quality=quality)
    rates = plan.groupBy(col("document.key.doc_id") % 2).agg(avg("repeats"))
    (_, low_quality_rate), (_, high_quality_rate) = sorted(rates.collect())
    assert low_quality_rate + high_quality_rate == pytest.approx(0.8)
    assert 1 - high_quality_rate == pytest.approx((1 - low_quality_rate) ** 4, abs=0.03)


def test_mix_repeats_whole_rows_and_is_deterministic_per_seed(spark):
    rows = make_skewed_rows() + make_edge_case_rows()
    columns = ("doc_id", "text", "lang", "source")
    mixed_df = mix_sources(make_corpus(spark, rows), [1, 2, 3])
    assert mixed_df.columns == make_corpus(spark, rows).columns
    result = collect_sorted_tuples(mixed_df, *columns)
    assert set(result) < set(rows)
    plan = build_mixing_plan(
        make_corpus(spark, rows[::-1], partitions=7), [1, 2, 3]
    ).collect()
    planned_counts = Counter()
    for row in plan:
        planned_counts[row.document.key.doc_id] += row.copies * row.repeats
    assert Counter(row[0] for row in result) == planned_counts
    assert (
        collect_sorted_tuples(
            mix_sources(make_corpus(spark, rows), [1, 2, 3], seed=1), *columns
        )
        != result
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_corpus(spark, []), [1]).count() == 0
