"""Vectorized word splitting, word hashing and n-gram hashing over Arrow batches of texts."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = r"[^\x20\x09-\x0D]+"
Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20, max_rows: int = 2048
) -> Batches:
    """Split batches by the byte size of ``text`` to limit the memory used by per-byte arrays."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows
        )
        split_indices = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes)) + 1
        for start, end in pairwise(
            [0, *split_indices, len(batch)] if len(batch) else []
        ):
            yield batch.slice(start, end - start)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of ``to_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def remaining_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position to the end of its segment, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and wherever any column changes value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def mark_covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the elements covered by any of the half-open ranges."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` elements starting at each position.

    Callers must skip windows that extend past the end of a text.
    """
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    windows = np.full(len(hashes), width, np.uint64)
    for offset in range(width):
        windows *= _GOLDEN
        windows += padded[offset : offset + len(hashes)]
    return mix_bits(windows)


class WordBatch:
    """Whitespace-delimited words of a batch of texts, indexed consecutively across the batch.

    Text ``i`` contains the words from ``bounds[i]`` up to, but excluding, ``bounds[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        self._source, self._edges = to_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        word_mask = (self._source != 32) & (self._source - np.uint8(9) > 4)
        transitions = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._starts = transitions[0::2]
        ends = transitions[1::2]
        self.bounds = np.searchsorted(ends, self._edges)
        self.counts = np.diff(self.bounds)
        # Build a whitespace-normalized copy with exactly one space after each word.
        word_mask[ends] = True
        self._spaced, self._offsets = self._source[word_mask], counts_to_offsets(
            ends - self._starts + 1
        )
        self._spaced[self._offsets[1:] - 1] = 32

    def __len__(self) -> int:
        return len(self._starts)

    def array(self) -> pa.Array:
        """Return all words as an Arrow array, each with a trailing space."""
        return from_bytes(self._spaced, self._offsets)

    def ids(self) -> np.ndarray:
        """Return dictionary-encoded word ids, comparable only within this batch."""
        return self.array().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        encoded = self.array().cast(pa.binary()).dictionary_encode()
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]

    def chars(self) -> np.ndarray:
        """Count the code points in each text, excluding word separators."""
        texts = from_bytes(self._spaced, self._offsets[self.bounds])
        return pc.utf8_length(texts).to_numpy() - self.counts

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[memoryview]:
        """Return the words in each half-open range, joined by single spaces."""
        slices = map(
            slice, self._offsets[starts].tolist(), (self._offsets[ends] - 1).tolist()
        )
        return map(self._spaced.data.__getitem__, slices)

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each maximal run of words selected by ``mask``."""
        text_indices = segment_ids(self.bounds)
        run_offsets = np.append(
            np.flatnonzero(mark_run_starts(mask, text_indices)), len(self)
        )
        is_selected = mask[run_offsets[:-1]]
        return (
            text_indices[run_offsets[:-1][is_selected]],
            run_offsets[:-1][is_selected],
            run_offsets[1:][is_selected],
        )

    def texts_without(
        self, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Return the texts with only the given ``runs`` and their trailing whitespace removed."""
        text_ends = self._edges[1:] - 1
        span_ends = np.minimum(
            np.append(self._starts, len(self._source))[ends], text_ends[text_indices]
        )
        span_offsets = np.column_stack([self._starts[starts], span_ends]).ravel()
        lengths = np.diff(span_offsets, prepend=0, append=len(self._source))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        keep_mask[text_ends] = False
        bytes_removed = np.bincount(
            text_indices, span_ends - self._starts[starts], len(text_ends)
        ).astype(np.int64)
        return from_bytes(
            self._source[keep_mask],
            counts_to_offsets(np.diff(self._edges) - 1 - bytes_removed),
        )


class WordCache:
    """Memoizes an expensive function that maps a word to packed numeric values.

    The first ``capacity`` short words are cached across batches. Frequent words tend to appear
    early, so these cover most of a corpus. A full cache is cleared when its hit rate drops, for
    example when the language changes.
    """

    def __init__(
        self, func: Callable[[str], bytes], dtype: type, capacity: int = 1 << 18
    ):
        self._function = func
        self._dtype = np.dtype(dtype)
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all words and ``word_offsets`` mapped to value offsets."""
        encoded = words.cast(pa.binary()).dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct_words))
        cache_misses = [idx for idx, result in enumerate(results) if result is None]
        if (
            len(self._known) >= self._capacity
            and len(cache_misses) > 0.8 * len(results) > 1000
        ):
            self._known.clear()
        for idx in cache_misses:
            results[idx] = self._compute(distinct_words[idx])
        data, byte_offsets = to_bytes(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return (
            data.view(self._dtype),
            byte_offsets[word_offsets] // self._dtype.itemsize,
        )

    def _compute(self, word: bytes) -> bytes:
        result = self._function(word.decode())
        if len(self._known) < self._capacity and len(word) <= 32:
            self._known[word] = result
        return result
