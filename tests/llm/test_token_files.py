"""Round-trip tests for token files and their Elias-Fano encoded document offsets."""

import io
import math
import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimcast.llm.elias_fano import EliasFano
from rimcast.llm.token_files import ShardReader, read_token_files, write_token_files
from tests.llm.support import make_corpus, make_edge_case_rows, sort_rows, generate_text
from tests.llm.test_tokens import library

VOCABULARY_FILE = "word_bpe_49k.json"


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)), st.integers(1, 40))
def test_elias_fano_round_trips_sorted_values_with_random_access(values, n_copies):
    values = sorted(values * n_copies)
    encoded = EliasFano.read(
        io.BytesIO(EliasFano.of(np.array(values, np.uint64)).to_bytes())
    )
    assert encoded.at(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_has_near_optimal_size_and_rejects_invalid_input():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_offset = 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < math.log2(offsets[-1] / len(offsets)) + 2.3
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.of(offsets[::-1])
    with pytest.raises(IndexError):
        EliasFano.of(offsets).at([len(offsets)])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_doc_id_order(spark, tmp_path, configure, end_id):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(i * 37 % 101, generate_text(i, i)) for i in range(101)]
    rows += [
        *make_edge_case_rows(),
        (-(2**63), "first"),
        (2**63 - 1, "last <|endoftext|>"),
    ]
    manifest = write_token_files(
        make_corpus(spark, rows), str(tmp_path), VOCABULARY_FILE, end_id
    ).collect()
    actual = (
        read_token_files(spark, str(tmp_path), with_ids=True).orderBy("start").collect()
    )

    expected = [
        (doc_id, [*library(VOCABULARY_FILE)(text or ""), end_id])
        for doc_id, text, *_ in rows
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == non_null_ids + [None] * (
        len(rows) - len(non_null_ids)
    )
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]
    assert all(
        r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.n_tokens}I", *r.ids))
        for r in actual
    )

    shard_paths = sorted(tmp_path.glob("shards/*.bin"))
    all_tokens = np.concatenate(
        [np.fromfile(path, "<u2" if end_id == 2 else "<u4") for path in shard_paths]
    )
    assert len(shard_paths) == len(manifest) > 1
    assert all_tokens.tolist() == [token for row in actual for token in row.ids]
    assert (
        ShardReader(str(shard_paths[0].with_suffix(""))).ids(2, 3).tolist()
        == actual[2].ids
    )


def test_ignores_orphaned_shards_and_refuses_to_overwrite_committed_output(
    spark, tmp_path
):
    docs_df = make_corpus(
        spark, [(doc_id, generate_text(doc_id, 100_000)) for doc_id in range(4)]
    )
    assert (
        write_token_files(
            docs_df, str(tmp_path), VOCABULARY_FILE, 2, shard_tokens=10
        ).count()
        > 1
    )
    (tmp_path / "shards/00000000-00000-lost.bin").write_bytes(b"half a shard")
    assert read_token_files(spark, str(tmp_path)).count() == 4
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), VOCABULARY_FILE, 2)


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_token_files(
            make_corpus(spark, []), str(tmp_path), VOCABULARY_FILE, 2
        ).count()
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
