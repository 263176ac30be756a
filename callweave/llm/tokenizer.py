"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from callweave.llm.arrays import lengths_to_bounds, concat_ranges
from callweave.llm.corpus import to_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The lookahead makes splitting several times slower and only matters in whitespace runs.
_NO_LOOKAHEAD_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")
_WHITESPACE_RUN_PATTERN = r"[\t-\r\x{85}\p{Z}]{2}"

# Lookup table for the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


class Vocabulary:
    """BPE merge ranks from a ``.tiktoken`` file. The end-of-text id is the highest rank + 1."""

    def __init__(self, path: str | None = None):
        path = path or os.path.join(
            os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_VOCABULARY
        )
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.name = Path(path).name
        self.end_of_text = max(self.ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        """Build a tiktoken encoding that treats special tokens as ordinary text."""
        return tiktoken.Encoding(
            self.name, pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


class BulkEncoder:
    """A faster, batched equivalent of ``Vocabulary.encoding``. Create it in the task that uses it.

    No token spans a word's leading space, so texts are split there and the segments deduplicated.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._exact = vocabulary.encoding()
        self._plain = vocabulary.encoding(_NO_LOOKAHEAD_SPLIT_PATTERN)
        self._token_bytes = np.zeros(vocabulary.end_of_text, np.int64)
        self._token_bytes[list(vocabulary.ranks.values())] = list(
            map(len, vocabulary.ranks)
        )

    def encode(self, texts: pa.ChunkedArray) -> list[bytes]:
        """Return the packed token ids of each text, terminated by the end-of-text id."""
        segments, text_bounds = _pieces([text.encode() for text in to_strings(texts)])
        dict_encoded = pc.dictionary_encode(segments)
        token_ids, starts, counts = self._encode_pieces(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        stream = token_ids[concat_ranges(starts[codes], counts[codes])]
        bounds = lengths_to_bounds(counts[codes])[text_bounds]
        eot_bytes = np.array(self._vocabulary.end_of_text, token_ids.dtype).tobytes()
        return [
            stream[start:end].tobytes() + eot_bytes
            for start, end in zip(bounds, bounds[1:])
        ]

    def _encode_pieces(
        self, segments: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each segment's start offset and token count."""
        is_word = pc.and_not(
            pc.starts_with(segments, " "),
            pc.match_substring_regex(segments, _WHITESPACE_RUN_PATTERN),
        )
        is_word = pc.and_(is_word, pc.not_equal(segments, " ")).to_numpy(
            zero_copy_only=False
        )
        words = segments.filter(is_word)
        word_bounds = lengths_to_bounds(pc.binary_length(words).to_numpy())
        joined_words = words.buffers()[2][: word_bounds[-1]].to_pybytes().decode()
        word_ids = self._plain.encode_to_numpy(joined_words)
        fallback_ids = [
            self._exact.encode_to_numpy(text)
            for text in segments.filter(~is_word).to_pylist()
        ]

        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[word_ids]), word_bounds
        )
        bounds = np.append(
            bounds, len(word_ids) + lengths_to_bounds(list(map(len, fallback_ids)))[1:]
        )
        inverse_order = np.argsort(np.argsort(~is_word, kind="stable"))
        token_ids = np.concatenate([word_ids, *fallback_ids]).astype(
            self._vocabulary.dtype
        )
        return token_ids, bounds[inverse_order], np.diff(bounds)[inverse_order]


def _pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each word's leading space. Return the segments and per-text bounds."""
    data = b"".join(texts)
    text_bounds = lengths_to_bounds(list(map(len, texts)))
    byte_values = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary[
        spaces[
            ~(
                _IS_WHITESPACE_LEAD_BYTE[byte_values[spaces + 1]]
                | is_boundary[spaces + 1]
            )
        ]
    ] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
    return segments, np.searchsorted(offsets, text_bounds)
