"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams. An SVM
for two related languages therefore learns only what distinguishes them, and is applied only to
texts of their family. The SVMs are trained in parallel Spark tasks, using the dual coordinate
descent of Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from rimcast.llm.documents import sanitize_text
from rimcast.llm.words import (
    Batches,
    WordBatch,
    counts_to_offsets,
    split_batches,
    to_bytes,
)
from rimcast.operators.ranking import top_k

UNDETERMINED = "und"
FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 4
MAX_LANGUAGES = 256
# ISO 639-1 codes by language family. Any unlisted label is treated as its own family.
FAMILIES = {
    "Baltic": "lt lv",
    "Bantu": "rw sn sw xh zu",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Indo-Aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg mi ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt ti",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az ba kk ky tk tr tt ug uz",
    "Uralic": "et fi hu",
}

_FAMILY_BY_LANGUAGE = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}
_LETTER = r"\p{L}"
_TEXT_BATCH_SIZE = 128
_EXCERPT_WORDS = (2, 6)


class OneVsOneClassifier(NamedTuple):
    """A multiclass classifier with one SVM weight vector per pair of ``labels``, in pair order."""

    labels: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted label and the logistic function of its smallest margin."""
        n_labels = len(self.labels)
        margins = np.full((len(features), n_labels, n_labels), np.inf)
        first, second = np.triu_indices(n_labels, 1)
        margins[:, first, second] = features @ self.weights.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = (1 + np.tanh(2 * margins.min(axis=2))) / 2
        winners = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return (
            np.array(self.labels, object)[winners],
            confidence[np.arange(len(winners)), winners],
        )


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]


def train_language_model(
    labelled: DataFrame,
    docs_per_language: int = 500,
    family_by_language: Mapping[str, str] = _FAMILY_BY_LANGUAGE,
    cost: float = 4.0,
) -> LanguageModel:
    """Train on ``(text, lang)``, sampling up to ``docs_per_language`` texts per language by hash.

    Rows with a null language or no letters are dropped, and duplicates count once. Empty input
    gives a model with no languages. To bound the model size, more than ``MAX_LANGUAGES`` languages
    raise ``ValueError``.
    """
    valid_docs = labelled.select(
        col("lang").cast("string").alias("lang"), sanitize_text()
    ).filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    valid_docs = valid_docs.withColumn("draw", xxhash64("text"))
    counts_df = valid_docs.groupBy("lang").agg(approx_count_distinct("draw"))
    doc_counts = dict(counts_df.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    families: dict[str, list[str]] = {}
    for language in sorted(doc_counts):
        families.setdefault(family_by_language.get(language, language), []).append(
            language
        )

    class_pairs = [(families[a], families[b]) for a, b in combinations(families, 2)]
    class_pairs += [
        ([a], [b]) for members in families.values() for a, b in combinations(members, 2)
    ]
    sample = _sample_per_language(valid_docs, doc_counts, docs_per_language)
    svm_weights = iter(_train_svms(sample, class_pairs, cost) if class_pairs else [])

    def build_classifier(labels: Sequence[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in combinations(labels, 2)]
        return OneVsOneClassifier(
            labels, np.array(weights, np.float32).reshape(-1, 1 << FEATURE_BITS)
        )

    return LanguageModel(
        build_classifier(list(families)),
        {name: build_classifier(families[name]) for name in families},
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, family, lang_pred, score)`` for each row, based only on its full text.

    The score, from 0 to 1, is the product of both stages' confidences. Null texts and texts with no
    letters get ``und``, a null family and a score of 0, as do all texts if the model has no
    languages. Ties go to the first label in code point order. IDs may be null or duplicated. Other
    columns are ignored, and empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (
            tuple(model.families),
            {name: tuple(clf) for name, clf in model.languages.items()},
        )
    )

    def predict(batches: Batches) -> Batches:
        family_params, language_params = broadcast_model.value
        for batch in split_batches(batches, max_rows=_TEXT_BATCH_SIZE):
            families = np.full(len(batch), None, object)
            languages, scores = np.full(len(batch), UNDETERMINED, object), np.zeros(
                len(batch)
            )
            rows = np.flatnonzero(batch["has_letter"].to_numpy(zero_copy_only=False))
            if language_params and len(rows):
                features = _extract_features(batch["text"])
                families[rows], scores[rows] = OneVsOneClassifier(
                    *family_params
                ).decide(features[rows])
                for family in set(families[rows]):
                    mask = families == family
                    languages[mask], confidence = OneVsOneClassifier(
                        *language_params[family]
                    ).decide(features[mask])
                    scores[mask] *= confidence
            labels = [pa.array(values, pa.string()) for values in (families, languages)]
            names = ["doc_id", "family", "lang_pred", "score"]
            yield pa.record_batch([batch["doc_id"], *labels, scores], names)

    return (
        docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())
        .withColumn("has_letter", col("text").rlike(_LETTER))
        .mapInArrow(
            predict, "doc_id long, family string, lang_pred string, score double"
        )
    )


def _sample_per_language(
    texts: DataFrame, doc_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Keep each language's lowest-hash texts, shuffling only about twice ``sample_size`` of them."""
    fractions = (
        when(col("lang") == lang, 2 * sample_size / n) for lang, n in doc_counts.items()
    )
    candidates = texts.filter(
        col("draw") / 2.0**64 + 0.5 < coalesce(*fractions, lit(0.0))
    )
    return top_k(candidates.distinct(), ["lang"], ["draw"], sample_size, "place")


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    data, bounds = to_bytes(padded)
    n_buckets = len(texts) << FEATURE_BITS
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(bounds)
    )
    counts = np.zeros(n_buckets, np.float32)
    ngram_hashes = np.ones(len(data), np.uint32)
    for step in range(MAX_NGRAM_LENGTH):
        ngram_hashes = ngram_hashes[: len(data[step:])]
        ngram_hashes ^= data[step:]
        ngram_hashes *= np.uint32(2654435761)
        buckets = ngram_hashes >> (32 - FEATURE_BITS) | row_offsets[: len(ngram_hashes)]
        counts += np.bincount(buckets, minlength=n_buckets)[:n_buckets]
        # Longer n-grams starting here would cross into the next text, so map them to a discarded row.
        row_offsets[np.maximum(bounds[1:] - step - 1, bounds[:-1])] = n_buckets
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


def _build_training_examples(batches: Batches) -> Batches:
    """Yield sparse features for each text, augmented with excerpts to cover short inputs."""
    for batch in split_batches(batches, max_rows=_TEXT_BATCH_SIZE):
        words = WordBatch(batch["text"])
        variants = [batch["text"]]
        for size in _EXCERPT_WORDS:
            starts = words.bounds[:-1] + batch["draw"].to_numpy() // size % words.counts
            excerpts = words.phrases(
                starts, np.minimum(starts + size, words.bounds[1:])
            )
            variants.append(pa.array(map(bytes, excerpts), pa.string()))
        for variant_index, features in enumerate(map(_extract_features, variants)):
            rows, cols = np.nonzero(features)
            offsets = counts_to_offsets(np.bincount(rows, minlength=len(batch))).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"],
                    "draw": batch["draw"].to_numpy() ^ variant_index,
                    "cells": pa.ListArray.from_arrays(offsets, cols.astype(np.int16)),
                    "values": pa.ListArray.from_arrays(offsets, features[rows, cols]),
                }
            )


def _train_svms(
    sample: DataFrame, class_pairs: Sequence[tuple[list[str], list[str]]], cost: float
) -> list[np.ndarray]:
    """Train one SVM per (positive, negative) pair of language sets and return the weights."""
    assignments = pa.Table.from_pylist(
        [
            {"machine": svm_id, "lang": language, "sign": sign}
            for svm_id, pair in enumerate(class_pairs)
            for sign, languages in zip((1.0, -1.0), pair)
            for language in languages
        ]
    )

    def train(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("draw", "ascending")])
        indices, values, labels = (
            examples[name].to_numpy() for name in ("cells", "values", "sign")
        )
        weights = fit_svm(indices, values, labels, cost)
        return pa.table({"machine": examples["machine"][:1], "weights": [weights]})

    schema = "lang string, draw long, cells array<short>, values array<float>"
    trained = (
        sample.mapInArrow(_build_training_examples, schema)
        .join(broadcast(sample.sparkSession.createDataFrame(assignments)), "lang")
        .groupBy("machine")
        .applyInArrow(train, "machine long, weights array<float>")
    )
    return list(trained.toArrow().sort_by("machine")["weights"].to_numpy())


def fit_svm(
    indices: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    labels: np.ndarray,
    cost: float,
    max_passes: int = 30,
) -> np.ndarray:
    """Minimise half the squared L2 norm of the weights plus ``cost`` times the squared hinge loss.

    Each example must be a sparse unit vector with a label of +1 or -1.
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    ridge = 1 / (2 * cost)
    labels = labels.tolist()
    for _ in range(max_passes):
        largest_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            margin = labels[i] * float(weights.take(indices[i]) @ values[i])
            step = max((1 - margin - ridge * duals[i]) / (1 + ridge), -duals[i])
            if step:
                duals[i] += step
                weights[indices[i]] += step * labels[i] * values[i]
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.02:
            break
    return weights
