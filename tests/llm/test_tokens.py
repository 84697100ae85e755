"""Test token encoding and counting against the tokenizer libraries run on unsplit text."""

from functools import cache
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rimcast.llm.token_counts import count_tokens
from rimcast.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    vocabulary_path,
)

VOCABULARY_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Synthetic fragments that could trigger tokenizer lookahead across a word boundary.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　́\0▁.,'!7aZéßİΣµ中。😀",
    *[
        "'s",
        "'ll",
        "the",
        "Word",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<s>",
        "가",
    ],
]


@cache
def library(file):
    if file.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(file)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(file))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def assert_encoding_matches_library(vocabulary, file, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        *map(library(file), texts)
    ]


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_per_word_encoding_matches_full_text_encoding(spark, file):
    vocabulary = load_vocabulary(spark, file).get()
    assert vocabulary._memo is not None

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def check_encoding(texts):
        assert_encoding_matches_library(vocabulary, file, texts)

    check_encoding()


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(VOCABULARY_FILES[0]))
    file = f"{tmp_path}/own.json"
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(file)
    assert_encoding_matches_library(
        load_vocabulary(spark, file).get(), file, ["One, two.\nThree", ""]
    )


@pytest.mark.parametrize("file", VOCABULARY_FILES)
def test_chunked_token_counts_match_full_text_counts(spark, file):
    texts = [
        generate_text("scraps", 3000, TEXT_FRAGMENTS),
        generate_text("dense", 3000, TEXT_FRAGMENTS).replace(" ", ""),
        f"{generate_text(1, 300)} {'ab' * 900} {generate_text(2, 3000)}",
        f"{generate_text(3, 50)}{' ' * 2000}{generate_text(4, 50)}",
        "<|endoftext|>" * 400,
        "中文没有空格。" * 700,
        "a" * 5000,
        *(
            "word " * 200 + "x" * extra_chars
            for extra_chars in (0, 199, 200, 201, 300, 301)
        ),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    counts_df = count_tokens(
        make_corpus(spark, rows), file, chunk_chars=400, overlap=100
    )
    actual = collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens", "n_chunks"
    )
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (doc_id, len((text or "").encode()), len(library(file)(text or "")))
        for doc_id, text, *_ in rows
    )
    n_chunks = {row[0]: row[3] for row in actual}
    assert n_chunks[9004] > 400, "ordinary text is spliced at the first try"
    assert 1 < n_chunks[2] < len(texts[2]) // 800, "an endless word widens the overlaps"


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(make_corpus(spark, []), VOCABULARY_FILES[0]).count() == 0
