"""Test substring deduplication against a reference implementation that indexes all n-grams."""

from random import Random

import numpy as np
import pytest

from rimcast.llm import substrings
from rimcast.llm.documents import to_keyed_text
from rimcast.llm.substrings import remove_repeats
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    split_words,
)


def deduplicate_substrings(rows, width):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row[0], row[1] or "") for row in rows if row[0] is not None
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text, *_ in rows:
        removed_indices = {
            i + offset
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
            for offset in range(width)
        }
        retained_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        yield doc_id, retained_words, len(retained_words) + len(
            removed_indices
        ), sorted(removed_indices)


def make_overlapping_rows():
    rng = Random(4)
    shared_words = generate_text("shared", 120).split()
    rows = [
        (500, "la " * 300),
        (501, "la " * 14),
        (502, "la " * 12),
        (503, "la di " * 40),
    ]
    for i in range(90):
        start = rng.randrange(100)
        shared_text = " ".join(shared_words[start : start + rng.randint(8, 40)])
        boilerplate = generate_text("everywhere", 15) if i % 2 else ""
        parts = [
            generate_text(i, rng.randint(0, 20)),
            shared_text,
            generate_text(-i, 3),
            boilerplate,
        ]
        rows.append(
            (rng.randrange(-200, 200), rng.choice([" ", "\n", " \t "]).join(parts))
        )
    return (
        rows
        + [(i + 600, row[1]) for i, row in enumerate(rows[:9])]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(("width", "group_size"), [(13, 1 << 16), (13, 40), (2, 64)])
def test_removes_ngrams_seen_in_earlier_documents(
    spark, monkeypatch, width, group_size
):
    monkeypatch.setattr(substrings, "_SCOUT_EVERY", 4)
    result = remove_repeats(
        make_corpus(spark, make_overlapping_rows()), width, group_size
    ).collect()
    actual = [
        (
            row.doc_id,
            split_words(row.text),
            row.n_words,
            [i for span in row.repeats for i in range(*span)],
        )
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        deduplicate_substrings(make_overlapping_rows(), width)
    )
    assert [row.n_removed for row in result] == [len(row[3]) for row in actual]


def test_reports_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d e f"), (2, " x\n\na  b c\td y  z\nd e f \n"), (3, "d e f")]
    result = (
        remove_repeats(make_corpus(spark, rows), min_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["a b c d e f", " x\n\ny  z\n", ""]
    assert [list(map(tuple, row.repeats)) for row in result] == [
        [],
        [(1, 5), (7, 10)],
        [(0, 3)],
    ]


def test_extends_skewed_prefixes_to_balance_partitions(spark):
    texts = (
        "the " + generate_text(seed, 300).replace(" ", " the ") for seed in range(20)
    )
    passages_df = to_keyed_text(make_corpus(spark, enumerate(texts))).selectExpr(
        "*", "0 AS start"
    )
    skewed_prefixes = substrings._find_skewed_prefixes(passages_df, 13, capacity=50)
    [batch] = passages_df.toArrow().combine_chunks().to_batches()
    blocks = substrings._partition_suffixes(batch, 13, skewed_prefixes, n_groups=30)
    sizes = np.array(
        [len(block) for block in substrings._decompress_blocks(blocks["leaves"])]
    )
    assert len(sizes) == 30 and sizes.max() < 2 * sizes.mean()


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus(spark, [])).count() == 0
