"""Public tokenizers, loaded once per worker, with token ids cached per distinct word.

Tokens do not cross word boundaries, so a text can be encoded by concatenating the ids of its
segments, most of which are cache hits. This is several times faster and gives the same result.
Vocabularies without this property are detected at load time and fall back to encoding whole texts.
"""

import os
import re
from array import array
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from rimcast.llm.shared import WorkerLocal
from rimcast.llm.words import (
    WordCache,
    counts_to_offsets,
    from_bytes,
    mark_run_starts,
    to_bytes,
)

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
# Word and separator combinations used to check that cached encoding matches the tokenizer.
_PROBE_WORDS = ("the", "McCoy's", "1984", "?!", "é", "中文", "ΟΔΟΣ", _LATIN_LETTERS)
_PROBE_SEPARATORS = (
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n ",
    "\r\n",
    "\t",
    "\xa0 ",
    ", ",
    ".",
    "...\n",
    ",'",
)
_PROBES = [
    "".join(parts)
    for parts in product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS[:4])
]


class Vocabulary:
    """Base tokenizer wrapper that encodes without adding special tokens, truncating or padding."""

    size: int
    fallback_ids = np.zeros(0, np.int64)
    """Byte-fallback token ids, used to encode out-of-vocabulary characters."""

    def __init__(self, supports_word_cache: bool):
        self._memo = (
            WordCache(self._encode_piece, np.uint32) if supports_word_cache else None
        )
        if self.encode(pa.array(_PROBES))[0].tolist() != list(
            chain(*map(self.ids, _PROBES))
        ):
            self._memo = None

    def ids(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer, bypassing the cache."""
        raise NotImplementedError

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's token ids, plus the token index and text offset of each word boundary."""
        raise NotImplementedError

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._memo is None:
            ids = [self.ids(text) for text in texts.to_pylist()]
            return np.fromiter(chain(*ids), np.uint32), counts_to_offsets(
                list(map(len, ids))
            )
        data, text_offsets = to_bytes(self._prefixed(texts))
        segment_offsets = _piece_bounds(data, text_offsets)
        return self._memo(
            from_bytes(data, segment_offsets),
            np.searchsorted(segment_offsets, text_offsets),
        )

    def _prefixed(self, texts: pa.Array) -> pa.Array:
        return texts

    def _encode_piece(self, segment: str) -> bytes:
        raise NotImplementedError


def _piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split texts into independently encodable segments.

    Splits before a space or newline that ends a word, and before a period or comma after a letter.
    """
    prev_byte, next_byte = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_byte == 32) | (next_byte == 10)) & (prev_byte > 32)
    is_boundary[1:-1] |= ((next_byte == 44) | (next_byte == 46)) & (
        (prev_byte | 32) - np.uint8(97) < 26
    )
    # Do not split after non-ASCII whitespace, whose UTF-8 lead byte is C2 or E1 to E3.
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_byte > 127)) + 1
    is_boundary[after_multibyte] = (data[after_multibyte - 2] != 0xC2) & (
        data[after_multibyte - 3] - np.uint8(0xE1) > 2
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _JsonVocabulary(Vocabulary):
    """Vocabulary loaded from a Hugging Face tokenizers ``.json`` file."""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._library.model.tokenize
        self._spelling = {
            ord(char): self._as_model_sees(char) for char in " " + _LATIN_LETTERS
        }
        self.size = self._library.get_vocab_size()
        added_tokens = self._library.get_added_tokens_decoder().values()
        super().__init__(
            self._library.pre_tokenizer is not None
            and all(
                re.fullmatch(r"[<\[][^\s.,]*", token.content) for token in added_tokens
            )
            and not any(token.rstrip for token in added_tokens)
        )

    def ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = self._library.encode(text, add_special_tokens=False)
        start_indices = np.flatnonzero(mark_run_starts(np.array(encoded.word_ids)))
        offsets = np.array([start for start, _ in encoded.offsets], np.int64)
        return np.array(encoded.ids, np.int64), start_indices, offsets[start_indices]

    def _as_model_sees(self, char: str) -> str:
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        char = normalizer.normalize_str(char) if normalizer is not None else char
        if pre_tokenizer is None:
            return char
        return "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(char))

    def _encode_piece(self, segment: str) -> bytes:
        # Plain Latin words can skip pre-tokenization, which costs more than the merges themselves.
        if _LATIN_WORD.fullmatch(segment):
            tokens = self._merge(segment.translate(self._spelling))
            return array("I", [token.id for token in tokens]).tobytes()
        return array("I", self.ids(segment)).tobytes()


class _SentencePieceVocabulary(Vocabulary):
    """Vocabulary loaded from a SentencePiece ``.model`` file."""

    def __init__(self, content: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lead_in = len(self.ids("\n"))
        self.size = self._library.vocab_size()
        pieces = self._library.id_to_piece(list(range(self.size)))
        self._opens_word = np.array([piece.startswith("▁") for piece in pieces])
        self._ends_blank = np.array([piece.endswith("▁") for piece in pieces])
        self._is_byte = np.array(self._library.is_byte(list(range(self.size))))
        whitespace_pieces = [f"<0x{code:02X}>" for code in range(9, 14)]
        self.fallback_ids = np.flatnonzero(
            self._is_byte & ~np.isin(pieces, whitespace_pieces)
        )
        super().__init__(
            not any(re.search("[^▁][▁\n]|[A-Za-z][.,]", piece) for piece in pieces)
        )

    def ids(self, text: str) -> list[int]:
        return self._library.encode(text)

    def word_starts(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        encoded = self._library.encode_as_offset_mapping(text)
        ids = np.array(encoded["ids"], np.int64)
        offsets = np.array([start for start, _ in encoded["offsets"]], np.int64)
        is_word_start = self._opens_word[ids[1:]] & ~self._ends_blank[ids[:-1]]
        follows_byte_fallback = self._is_byte[ids[:-1]] & ~self._is_byte[ids[1:]]
        start_indices = np.flatnonzero(is_word_start | follows_byte_fallback) + 1
        return ids, start_indices, offsets[start_indices]

    def _prefixed(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _encode_piece(self, segment: str) -> bytes:
        # SentencePiece prepends a space to every input. A leading newline separates it from the segment.
        return array("I", self.ids("\n" + segment)[self._lead_in :]).tobytes()


def load_vocabulary(spark: SparkSession, filename: str) -> WorkerLocal[Vocabulary]:
    """Distribute a vocabulary file to the executors. Relative paths resolve against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), filename)
    class_by_suffix = {".json": _JsonVocabulary, ".model": _SentencePieceVocabulary}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"A vocabulary is a .json or a .model file, which {filename} is not."
        )
    return WorkerLocal(spark, class_by_suffix[path.suffix], path.read_bytes())
