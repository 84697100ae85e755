"""Filter documents by quality, using metrics from public tokenizers.

Vocabularies are trained on ordinary prose, which they encode as long, varied tokens. Symbol-heavy
text, all caps and mojibake split into short tokens or single bytes, while menus and keyword
stuffing repeat a few tokens. Typical values vary by language and script, so each combination has
its own thresholds, set relative to the medians of its documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, sqrt, struct, try_divide, when

from rimcast.llm.documents import (
    KEY_FIELD,
    hint_shuffle_hash,
    sanitize_text,
    row_key,
    checkpoint_and_cleanup,
    exclude_keys,
)
from rimcast.llm.vocabulary import Vocabulary, load_vocabulary
from rimcast.llm.words import (
    Batches,
    WordBatch,
    counts_to_offsets,
    mark_covered,
    segment_ids,
    remaining_in_segment,
    mark_run_starts,
    mix_bits,
    split_batches,
    to_bytes,
    window_hashes,
)
from rimcast.operators.joins import lookup_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5
ENTROPY_TOKENS = 128
# Unicode scripts that get their own thresholds, in addition to Latin.
SCRIPTS = """Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Tamil Telugu Thai Georgian
    Ethiopic Hangul Hiragana Katakana Han""".split()

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")


class QualityRules(NamedTuple):
    """Thresholds a document must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, at most ``max_repeat_percent`` percent of
    them repeated. The other thresholds are relative to the medians for the document's language and
    script: characters per token between the two factors in ``chars_per_token``, a byte-fallback
    share at most ``extra_fallback`` higher, and at least ``entropy`` times the token entropy.
    Metrics are noisier for short texts, so the accepted ranges for a text of n words are widened by
    a factor of sqrt(1 + ``noise_words`` / n).
    """

    vocabulary_files: Sequence[str] = ("piece_bpe_32k.model", "byte_bpe_50k.json")
    min_words: int = 10
    max_repeat_percent: int = 20
    chars_per_token: tuple[float, float] = (0.8, 1.5)
    extra_fallback: float = 0.1
    entropy: float = 0.94
    noise_words: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return metrics and the filter result for each row of ``(doc_id, text)`` and optional ``lang``.

    - ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters in ``SYMBOLS``;
      ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, words in
      five-word windows that occur more than once in the text.
    - ``base_failed``, ``kept``, and the first rejection ``reason``.
    - ``script``, the dominant script; ``chars_per_token``; ``fallback_share``, the fraction of
      byte-fallback tokens; ``token_entropy``, computed within blocks of ``ENTROPY_TOKENS`` and
      normalised by its maximum. With several vocabularies, the fallback share is the maximum and
      the other token metrics are means.

    A null text is treated as empty: it has zero counts and null metrics, and fails the base rules.
    Documents without a language are compared with each other, by script. Texts are never truncated.
    IDs may be null or duplicated, and rows are not deduplicated for the medians. Thresholds are
    inclusive. Other columns are ignored, and empty input gives empty output.
    """
    result_cols = ("base_failed", col("reason").isNull().alias("kept"), "reason")
    return _judged(docs, rules).select(
        "key.doc_id", *_COUNT_COLUMNS, *result_cols, "script", *_METRIC_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``assess_quality``, keeping all columns.

    Rows with the same ID and text are dropped together, even if their languages differ and only one
    is rejected.
    """
    rejected_keys = (
        _judged(docs, rules).filter("reason IS NOT NULL").select("key").distinct()
    )
    return exclude_keys(docs, hint_shuffle_hash(checkpoint_and_cleanup(rejected_keys)))


def _judged(docs: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = col("n_words")
    is_too_short = n_words < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    metrics = (
        checkpoint_and_cleanup(_compute_metrics(docs, rules.vocabulary_files))
        .withColumn("base_failed", is_too_short | is_repetitive)
        .withColumn("peers", struct("lang", "script"))
    )
    # Rounding bounds the size of the per-language histogram that is shuffled to compute the median.
    medians = (
        median(F.round(name, 3)).alias(f"usual_{name}") for name in _METRIC_COLUMNS
    )
    baselines = metrics.filter("NOT base_failed").groupBy("peers").agg(*medians)

    tolerance = sqrt(1 + try_divide(lit(rules.noise_words), n_words))
    length_ratio = try_divide("chars_per_token", "usual_chars_per_token")
    entropy_ratio = try_divide("token_entropy", "usual_token_entropy")
    extra_fallback = col("fallback_share") - col("usual_fallback_share")
    reason = (
        when(is_too_short, "few words")
        .when(is_repetitive, "repeated words")
        .when(extra_fallback > rules.extra_fallback * tolerance, "byte fallback")
        .when(length_ratio < F.pow(rules.chars_per_token[0], tolerance), "short tokens")
        .when(length_ratio > F.pow(rules.chars_per_token[1], tolerance), "long tokens")
        .when(entropy_ratio < F.pow(rules.entropy, tolerance), "low entropy")
    )
    return lookup_join(metrics, baselines, "peers", "left").withColumn("reason", reason)


def _compute_metrics(docs: DataFrame, vocabulary_files: Sequence[str]) -> DataFrame:
    vocabularies = [
        load_vocabulary(docs.sparkSession, file) for file in vocabulary_files
    ]

    def compute_batch_metrics(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = batch["text"]
            counts = _compute_base_counts(texts)
            length, fallback, entropy = zip(
                *(
                    _compute_fertility_metrics(texts, vocab.get())
                    for vocab in vocabularies
                )
            )
            metrics = (
                np.mean(length, axis=0),
                np.max(fallback, axis=0),
                np.mean(entropy, axis=0),
            )
            metrics = [pa.array(values, mask=counts[0] == 0) for values in metrics]
            yield pa.record_batch(
                [
                    batch["key"],
                    batch["lang"],
                    _detect_scripts(texts),
                    *counts,
                    *metrics,
                ],
                ["key", "lang", "script", *_COUNT_COLUMNS, *_METRIC_COLUMNS],
            )

    lang = col("lang") if "lang" in docs.columns else lit(None)
    fields = [KEY_FIELD, "lang string", "script string"]
    fields += [f"{name} long" for name in _COUNT_COLUMNS] + [
        f"{name} double" for name in _METRIC_COLUMNS
    ]
    texts = docs.select(row_key(), lang.cast("string").alias("lang"), sanitize_text())
    return texts.mapInArrow(compute_batch_metrics, ", ".join(fields))


def _compute_base_counts(texts: pa.Array) -> list[np.ndarray]:
    words = WordBatch(texts)
    raw_texts = texts.cast(pa.binary()).to_pylist()
    n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    n_dup_lines = [len(lines) - len(set(lines)) for lines in lines_per_text]
    counts = (
        words.counts,
        words.chars(),
        n_symbols,
        n_dup_lines,
        _detect_repeated_words(words),
    )
    return [np.asarray(values, np.int64) for values in counts]


def _detect_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by a repeated window.

    Windows are compared by 64-bit hashes, which only need to be collision-free within one batch.
    """
    salted_hashes = mix_bits(
        (segment_ids(words.bounds) << 32 | words.ids()).view(np.uint64)
    )
    starts = np.flatnonzero(remaining_in_segment(words.bounds) >= REPEAT_WORDS)
    windows = window_hashes(salted_hashes, REPEAT_WORDS)[starts]
    sorted_windows = np.sort(windows)
    is_repeated = pc.is_in(
        windows, pa.array(sorted_windows[~mark_run_starts(sorted_windows)])
    )
    starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    return _count_per_text(
        mark_covered(len(words), starts, starts + REPEAT_WORDS), words.bounds
    )


def _count_per_text(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def _compute_fertility_metrics(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    ids, bounds = vocabulary.encode(texts)
    n_tokens = np.maximum(np.diff(bounds), 1)
    n_fallback = _count_per_text(
        np.isin(ids, vocabulary.fallback_ids, kind="table"), bounds
    )
    return (
        pc.utf8_length(texts).to_numpy() / n_tokens,
        n_fallback / n_tokens,
        _compute_entropy(ids, bounds),
    )


def _compute_entropy(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute normalised token entropy over equal-sized blocks, as entropy grows with length."""
    n_tokens = np.diff(bounds)
    n_blocks = -(-n_tokens // ENTROPY_TOKENS)
    block_offsets = counts_to_offsets(n_blocks)
    text_ids = segment_ids(block_offsets)
    block_sizes = (
        n_tokens[text_ids] + remaining_in_segment(block_offsets) - 1
    ) // n_blocks[text_ids]
    token_keys = np.sort(
        np.repeat(np.arange(len(block_sizes)) << 32, block_sizes) | ids
    )
    run_starts = np.flatnonzero(mark_run_starts(token_keys))
    n_log_n = np.arange(ENTROPY_TOKENS + 1) * np.log2(
        np.arange(ENTROPY_TOKENS + 1).clip(1)
    )
    repeat_penalties = n_log_n[np.diff(run_starts, append=len(token_keys))]
    entropy_deficit = np.bincount(
        text_ids[token_keys[run_starts] >> 32], repeat_penalties, len(n_tokens)
    )
    max_entropy = np.bincount(text_ids, n_log_n[block_sizes], len(n_tokens))
    return 1 - entropy_deficit / np.maximum(max_entropy, 1)


def _detect_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's dominant script by letter count, or Latin if it has no letters."""
    data, bounds = to_bytes(texts)
    # Fast path: a text whose bytes are mostly ASCII letters is Latin and needs no decoding.
    n_other_bytes = _count_per_text((data | 32) - np.uint8(97) >= 26, bounds)
    ambiguous_rows = np.flatnonzero(2 * n_other_bytes >= np.diff(bounds))
    script_names = np.array(["Latin", *SCRIPTS, "Other"])
    ambiguous_texts = texts.take(ambiguous_rows)

    def count_chars(char_class: str) -> np.ndarray:
        return pc.utf8_length(
            pc.replace_substring_regex(ambiguous_texts, rf"\P{{{char_class}}}+", "")
        ).to_numpy()

    script_ids = np.zeros(len(texts), np.int64)
    if len(ambiguous_rows):
        letter_counts = [count_chars(script) for script in script_names[:-1]]
        script_ids[ambiguous_rows] = np.argmax(
            [*letter_counts, count_chars("L") - sum(letter_counts)], axis=0
        )
    return pa.array(script_names[script_ids], pa.string())
