"""Read and write a corpus as binary token id files with Elias-Fano encoded document boundaries.

Directory layout:

- ``shards/NAME.bin``: the concatenated token ids of many documents, as little-endian 16-bit
  integers if the vocabulary fits and 32-bit otherwise. Training jobs can memory-map it directly.
- ``shards/NAME.idx``: a header followed by two Elias-Fano sequences: the document offsets in the
  token array, then the document ids relative to the first.
- ``manifest``: a Parquet table listing each shard and its global token offset.

Each task attempt writes uniquely named shards, and Spark commits the manifest last. At worst, a
lost executor leaves orphaned files that the manifest does not reference.
"""

import io
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from rimcast.llm.documents import sanitize_text, checkpoint_and_cleanup
from rimcast.llm.elias_fano import EliasFano
from rimcast.llm.vocabulary import Vocabulary, load_vocabulary
from rimcast.llm.words import Batches, counts_to_offsets, split_batches
from rimcast.sources.files import Location

MAGIC = b"RIMTOK01"
# Header fields: magic bytes, bytes per token id, first document id.
_HEADER_FORMAT = "<8sBq"
_SHARDS_PER_TASK = 8


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    vocabulary_file: str,
    eos_id: int,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize every row of ``docs``, append ``eos_id``, and write shards in ``doc_id`` order.

    ``output_dir`` must not already contain a manifest and must be writable by pyarrow from every
    executor (shared disk, HDFS, S3 or GCS). Shards roll over at about ``shard_tokens`` tokens;
    documents are never split. Returns the manifest: ``(shard, start, n_docs, n_tokens)``.

    Null texts are treated as empty and encode to just ``eos_id``. Duplicate rows are all written.
    Rows with the same id are ordered by text hash, and null ids sort last. Other columns are
    ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    if Location(spark, f"{output_dir}/manifest").exists():
        raise FileExistsError(f"{output_dir} already holds token files.")
    vocabulary = load_vocabulary(spark, vocabulary_file)
    root = Location(spark, output_dir).qualified()

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        encoded_batches = (
            _encode(batch, vocabulary.get(), eos_id) for batch in split_batches(batches)
        )
        for shard_index, shard in enumerate(
            _group_into_shards(encoded_batches, shard_tokens)
        ):
            name = f"{partition_id:08d}-{shard_index:05d}-{attempt_id}"
            n_docs, n_tokens = _write_shard(f"{root}/shards/{name}", shard)
            yield pa.record_batch(
                {"shard": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    # Range partition by id and text hash so that rows with a skewed id are spread across tasks.
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    shards = checkpoint_and_cleanup(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitize_text())
        .mapInArrow(write_partition, "shard string, n_docs long, n_tokens long")
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    manifest = shards.select("shard", start_offset.alias("start"), "n_docs", "n_tokens")
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)`` per document, plus ``ids`` if ``with_ids``.

    ``start`` is the document's global token offset. The checksum is computed over its token ids as
    little-endian 32-bit integers, regardless of their width on disk.
    """
    root = Location(spark, input_dir).qualified()

    def read_shards(batches: Batches) -> Batches:
        for manifest_entry in (row for batch in batches for row in batch.to_pylist()):
            shard = ShardReader(f"{root}/shards/{manifest_entry['shard']}")
            token_ids = shard.ids(0, len(shard))
            bounds = shard.offsets(np.arange(len(shard) + 1))
            documents = np.split(token_ids, bounds[1:-1])
            columns = {
                "doc_id": shard.doc_ids(),
                "start": manifest_entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids_crc32": [
                    zlib.crc32(document.astype("<u4")) for document in documents
                ],
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    bounds.astype("i4"), token_ids.astype("i4")
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" * with_ids
    manifest = spark.read.parquet(f"{input_dir}/manifest")
    n_tasks = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _SHARDS_PER_TASK
    )
    return manifest.repartition(n_tasks).mapInArrow(read_shards, schema)


class ShardReader:
    """Random-access reader for the documents in a shard. ``path`` excludes the file extension."""

    def __init__(self, path: str):
        self._files, self._path = _open(path)
        with self._files.open_input_file(f"{self._path}.idx") as file:
            index = io.BytesIO(file.read())
        header = index.read(struct.calcsize(_HEADER_FORMAT))
        magic, self._id_bytes, self._first_doc_id = struct.unpack(
            _HEADER_FORMAT, header
        )
        if magic != MAGIC:
            raise ValueError(f"{path}.idx is not the index of a shard.")
        self._offsets = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._offsets.size - 1

    def offsets(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the token offsets within the shard of the documents at ``doc_indices``."""
        return self._offsets.at(doc_indices).astype(np.int64)

    def ids(self, start_index: int, end_index: int) -> np.ndarray:
        """Read only the token ids of the documents in ``[start_index, end_index)``."""
        start_byte, end_byte = (
            self.offsets([start_index, end_index]) * self._id_bytes
        ).tolist()
        with self._files.open_input_file(f"{self._path}.bin") as file:
            return np.frombuffer(
                file.read_at(end_byte - start_byte, start_byte), f"<u{self._id_bytes}"
            )

    def doc_ids(self) -> pa.Array:
        non_null_ids = (
            self._doc_ids.at(np.arange(self._doc_ids.size)).view(np.int64)
            + self._first_doc_id
        )
        return pa.concat_arrays(
            [
                pa.array(non_null_ids),
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
            ]
        )


class _EncodedBatch(NamedTuple):
    ids: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray


def _encode(
    batch: pa.RecordBatch, vocabulary: Vocabulary, eos_id: int
) -> _EncodedBatch:
    token_ids, bounds = vocabulary.encode(batch["text"])
    token_ids = token_ids.astype(
        "<u2" if max(vocabulary.size - 1, eos_id) < 1 << 16 else "<u4"
    )
    doc_ids = batch["doc_id"].drop_null().to_numpy().copy()
    return _EncodedBatch(
        np.insert(token_ids, bounds[1:], eos_id), np.diff(bounds) + 1, doc_ids
    )


def _group_into_shards(
    batches: Iterable[_EncodedBatch], shard_tokens: int
) -> Iterator[list[_EncodedBatch]]:
    shard, n_tokens = [], 0
    for batch in batches:
        shard.append(batch)
        n_tokens += len(batch.ids)
        if n_tokens >= shard_tokens:
            yield shard
            shard, n_tokens = [], 0
    if shard:
        yield shard


def _write_shard(path: str, batches: list[_EncodedBatch]) -> tuple[int, int]:
    """Write a shard's ``.bin`` and ``.idx`` files and return its document and token counts."""
    fs, path = _open(path)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(f"{path}.bin") as file:
        for batch in batches:
            file.write(batch.ids)
    bounds = counts_to_offsets(np.concatenate([batch.lengths for batch in batches]))
    doc_ids = np.concatenate([batch.doc_ids for batch in batches])
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}.idx") as file:
        file.write(
            struct.pack(_HEADER_FORMAT, MAGIC, batches[0].ids.itemsize, first_doc_id)
        )
        file.write(EliasFano.of(bounds).to_bytes())
        file.write(EliasFano.of((doc_ids - first_doc_id).view(np.uint64)).to_bytes())
    return len(bounds) - 1, int(bounds[-1])


def _open(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a pyarrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
