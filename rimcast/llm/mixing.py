"""Mix data sources to target weights, using only built-in Spark functions.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement, following Efraimidis and Spirakis, "Weighted random sampling with a
reservoir" (2006): each document's sampling key is an exponential variate divided by its quality
weight, and documents are selected in key order until the budget is exhausted.
"""

from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rimcast.llm.documents import hint_shuffle_hash, row_key, checkpoint_and_cleanup
from rimcast.llm.words import WORD
from rimcast.operators.joins import lookup_join
from rimcast.operators.ranking import with_consecutive_ids

Weights = Mapping[str | None, float] | Sequence[float]
MIN_QUALITY = 1e-3


def word_count() -> Column:
    """Count the words in ``text``. This is the default document size."""
    return regexp_count("text", lit(WORD))


def symbol_quality_score() -> Column:
    """Return the default quality weight: 1 for plain prose, 1/2 at one symbol run per 100 bytes."""
    n_symbol_runs = regexp_count("text", lit("[#*$%&|<>]+|!!+"))
    return try_divide(
        octet_length("text"), octet_length("text") + n_symbol_runs * 100.0
    )


def build_mixing_plan(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each ``(doc_id, text, source)`` document appears in the mix.

    The budget, ``total_share`` times the corpus size, is split across sources by ``weights``:
    either a mapping from source to weight (unlisted sources get 0), or a list assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_epochs`` times
    the source's size, and the excess is redistributed to the other sources by weight. Documents are
    selected whole and with all their copies, so a source can miss its target by up to half of that
    combined size. The same ``seed`` gives the same mix regardless of input partitioning.

    The output columns are ``document`` (its ``key`` and ``source``), ``copies``, ``size``,
    ``source_size``, ``target`` and ``repeats``. Rows with the same ID, text and source are
    ``copies`` of one document, and each appears ``repeats`` times. Null is a valid source, and IDs
    may be null. A null size, such as that of a null text, counts as 0. Quality is raised to
    ``MIN_QUALITY`` if it is null or lower. Sampling key ties are broken by ID. Other columns are
    ignored unless ``size`` or ``quality`` references them, and empty input gives empty output.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not all(
        0 <= value < inf for value in (*weight_values, total_share)
    ):
        raise ValueError(
            "A mix needs weights and a total share that are finite and not negative."
        )
    size = coalesce(word_count() if size is None else size, lit(0)).cast("long")
    quality = greatest(
        symbol_quality_score() if quality is None else quality, lit(MIN_QUALITY)
    )
    agg_exprs = F.max(size).alias("size"), F.max(quality).alias("quality")
    documents = checkpoint_and_cleanup(
        docs.groupBy(_document_struct())
        .agg(count("*").alias("copies"), *agg_exprs)
        .withColumn("mass", col("size") * col("copies"))
        # Wrap the source in a struct to make it a null-safe join key.
        .withColumn("origin", struct("document.source"))
    )
    sources = documents.groupBy("origin").agg(
        F.sum("mass").alias("source_size"), count("*").alias("n_documents")
    )
    targets = _with_targets(
        checkpoint_and_cleanup(_with_weights(sources, weights)), total_share, max_epochs
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "document"), 12) + 0.5) / 2.0**52
    sampling_key = -ln(uniform) / col("quality")
    keyed_docs = lookup_join(documents, targets, "origin").withColumn(
        "draw", sampling_key
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_budget = col("target") - full_epochs * col("source_size")
    is_sampled = col("mass_before") + col("mass") / 2 < remaining_budget
    return _with_mass_prefix_sums(keyed_docs).select(
        "document",
        "copies",
        "size",
        "source_size",
        "target",
        (full_epochs + is_sampled.cast("int")).cast("int").alias("repeats"),
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat or drop each row of ``docs`` according to ``build_mixing_plan``, keeping all columns."""
    plan = build_mixing_plan(docs, weights, **options)
    selected = hint_shuffle_hash(
        checkpoint_and_cleanup(plan.filter("repeats > 0").select("document", "repeats"))
    )
    return (
        docs.select(_document_struct(), struct("*").alias("row"))
        .join(selected, "document")
        .select("row", explode(sequence(lit(1), "repeats")))
        .select("row.*")
    )


def _document_struct() -> Column:
    return struct(row_key(), col("source").cast("string").alias("source")).alias(
        "document"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            when(source.eqNullSafe(name), float(weights[name])) for name in weights
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    sources = sources.withColumn("unnamed", source.isNull())
    indexed_sources = with_consecutive_ids(sources, ["unnamed", "origin"], "place", 0)
    round_robin_weight = lit([float(value) for value in weights])[
        col("place") % len(weights)
    ]
    return indexed_sources.withColumn("weight", round_robin_weight).drop(
        "place", "unnamed"
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size by weighted water-filling, up to its cap.

    Each iteration is a single aggregation, so this scales to as many sources as a crawl has hosts.
    It splits the budget left by capped sources among the rest, which raises the level (the target
    per unit of weight) without overshooting. Every iteration halves either the excess or the
    uncapped weight, so the loop converges quickly.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        [next_level] = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", least(cap.cast("double"), level * weight)
            )
        level = next_level


def _with_mass_prefix_sums(keyed_docs: DataFrame) -> DataFrame:
    """Add per-source prefix sums of ``mass`` in ``draw`` order, avoiding a single-task sort.

    The sampling keys are split into equal-width buckets on a log scale. For any weights, the log of
    a key has a density of at most 1/e, so with a bucket width of 1/sqrt(n), both the documents per
    bucket and the buckets per source are on the order of sqrt(n).
    """
    bucketed = keyed_docs.withColumn("slice", floor(ln("draw") * sqrt("n_documents")))
    offset = F.sum("total").over(Window.partitionBy("origin").orderBy("slice")) - col(
        "total"
    )
    offsets = (
        bucketed.groupBy("origin", "slice")
        .agg(F.sum("mass").alias("total"))
        .select("origin", "slice", offset.alias("offset"))
    )
    bucket_window = Window.partitionBy("origin", "slice").orderBy("draw", "document")
    mass_before = col("offset") + F.sum("mass").over(bucket_window) - col("mass")
    return bucketed.join(offsets, ["origin", "slice"]).withColumn(
        "mass_before", mass_before
    )
