"""Test quality metrics against a Python reference, and thresholds on deliberately degraded text."""

import math
from collections import Counter

import pytest

from rimcast.llm.quality import QualityRules, assess_quality, drop_low_quality
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)
from tests.llm.test_tokens import library

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_python_reference(spark):
    texts = [
        "a b\n\n \na b\na b \n \n\xa0\n\xa0\na b\r\n<#> 100% & |$*",
        "x " * 6,
        "x " * 5,
        *(f"a b c d e {generate_text(n, n)} a b\nc d e" for n in (39, 40)),
        generate_text(1, 9),
        generate_text(1, 10),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = assess_quality(make_corpus(spark, rows, partitions=1)).collect()
    assert sort_rows(
        (row.doc_id, *(row[name] for name in COUNT_COLUMNS)) for row in result
    ) == sort_rows((row[0], *compute_base_counts(row[1])) for row in rows)
    assert not any(row.kept for row in result if row.base_failed)
    assert all((row.token_entropy is None) == (row.n_words == 0) for row in result)


def test_token_metrics_match_reference_tokenizer(spark):
    vocab_file = "piece_bpe_32k.model"
    texts = [generate_text(1, 30), "ᚠᚢᚦ runes\nand words, words, words"]
    result = assess_quality(
        make_corpus(spark, enumerate(texts)).drop("lang"), QualityRules([vocab_file])
    )
    for text, row in zip(texts, result.orderBy("doc_id").collect()):
        ids = library(vocab_file)(text)
        entropy = -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )
        assert row.chars_per_token == pytest.approx(len(text) / len(ids))
        assert row.token_entropy == pytest.approx(entropy / math.log2(len(ids)))
        assert row.fallback_share == pytest.approx(
            sum(131 <= token_id < 259 for token_id in ids) / len(ids)
        )


def test_thresholds_reject_outliers_per_language_and_script(spark):
    amharic = list("ሀለሐመሠረሰቀበተነአከወዘየደገጠ")
    russian = "по на ст ра ко но ва ли ен то ре".split()
    valid_rows = [(generate_text(n, 150), "en") for n in range(30)]
    valid_rows += [(generate_text(n, 150, amharic), "am") for n in range(5)]
    valid_rows += [(generate_text(n, 150, russian), None) for n in range(5)]
    outliers = {
        generate_text("hex", 150, list("0123456789abcdef")): "short tokens",
        f"{generate_text('half', 150)} {generate_text('runes', 40, list('ᚠᚢᚦᚨᚱᚲ'))}": "byte fallback",
        generate_text("menu", 150).replace(" ", " | "): "low entropy",
    }
    rows = [
        (n, *row)
        for n, row in enumerate([*((text, "en") for text in outliers), *valid_rows])
    ]
    docs = make_corpus(spark, rows)
    result = assess_quality(docs).orderBy("doc_id").collect()
    assert [row.reason for row in result] == [
        *outliers.values(),
        *[None] * len(valid_rows),
    ]
    assert [row.script for row in result[-11::5]] == ["Latin", "Ethiopic", "Cyrillic"]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "text", "lang") == sort_rows(valid_rows)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_corpus(spark, [])).count() == 0
