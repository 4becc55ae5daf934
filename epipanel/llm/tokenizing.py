"""Tokenize text with a public tokenizer, encoding each distinct word once.

A tokenizer never merges across pre-token boundaries, and two positions are always such a
boundary: the start of ASCII whitespace, and between a letter and a period or comma. In this module
a *word* is the span between those boundaries. A text's token ids are the concatenated ids of its
words, so only uncached words need to go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from epipanel.errors import EpipanelError
from epipanel.llm.arrays import (
    sizes_to_offsets,
    byte_lengths,
    flatten_bytes,
    release_memory,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 48
_ENCODE_BATCH_SIZE = 256
_NON_ASCII_WHITESPACE = [
    chr(code_point).encode()
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]
# Words whose byte length is unchanged by normalization: ASCII, Latin, Cyrillic, Han and Hangul.
_STABLE_WORD_PATTERN = (
    r"^[ \n][!-~\x{C0}-\x{12F}\x{400}-\x{45F}\x{4E00}-\x{9FFF}\x{AC00}-\x{D7A3}]+$"
)
# The symbols for space and line feed in byte-level vocabularies.
_SPACE_SYMBOLS = "ĠĊ"
_PROBE_TEXT = "It's  a probe,\n\n of 12.5%  cuts.\r\n\tΟΔΟΣ é ́ <|endoftext|> x  "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise EpipanelError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return str(Path(folder, name))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat word array and per-text offsets. Null texts have no words."""
    data, text_offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] & ~is_space[:-1]
    # Non-ASCII whitespace may belong to the same pre-token as the space that follows it.
    ambiguous_starts = np.flatnonzero(is_start[1:] & (data > 0x7F)) + 1
    preceding_bytes = data.take(
        ambiguous_starts[:, None] + np.arange(-3, 0), mode="clip"
    )
    for size in (2, 3):
        suffixes = (
            np.ascontiguousarray(preceding_bytes[:, -size:]).view(f"S{size}").ravel()
        )
        is_start[ambiguous_starts[np.isin(suffixes, _NON_ASCII_WHITESPACE)]] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[
        before_punctuation[data[before_punctuation] - np.uint8(ord("a")) < 26] + 1
    ] = True
    is_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_start)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)


@dataclass(frozen=True)
class EncodedWords:
    """The words of a text batch, their token ids (little-endian uint32) and per-text offsets."""

    words: pa.Array
    ids: pa.Array
    bounds: np.ndarray

    def token_counts(self) -> np.ndarray:
        """Return the number of tokens in each word."""
        return byte_lengths(self.ids) // ID_TYPE.itemsize

    def text_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        offsets = sizes_to_offsets(self.token_counts())[self.bounds]
        return (
            np.frombuffer(self.ids.buffers()[2] or b"", ID_TYPE, offsets[-1]),
            offsets,
        )


class WordEncoder:
    """A tokenizer broadcast to the executors, so they need no local copy of its file."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text("utf-8")
        cached_tokenizer = _CachedTokenizer(definition)
        expected_ids = cached_tokenizer.tokenizer.encode(
            _PROBE_TEXT, add_special_tokens=False
        ).ids
        if (
            cached_tokenizer.encode(pa.array([_PROBE_TEXT])).text_ids()[0].tolist()
            != expected_ids
        ):
            raise EpipanelError(
                f"the tokens of {path} depend on text beyond white space"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> EncodedWords:
        """Encode full texts without adding special tokens. Call this inside a Spark task."""
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        state = self._shared.value
        if "lexicon" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["lexicon"] = _CachedTokenizer(state["definition"])
            release_memory()
        return state["lexicon"].encode(texts)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the ``ids`` between consecutive ``offsets`` as binary values, without copying them."""
    buffers = [None, pa.py_buffer(offsets * ID_TYPE.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _CachedTokenizer:
    """A tokenizer that caches the ids of the first words it sees, which include the common ones."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        stripped_tokens = (
            token.removesuffix(suffix).lstrip(_SPACE_SYMBOLS) for token in tokens
        )
        self._token_bytes = np.fromiter(map(len, stripped_tokens), np.int64)
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> EncodedWords:
        words, text_offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        # Each cached word is looked up in the batch, so small batches check only a cache prefix.
        matches = pc.index_in(self._words[: 2 * len(words)], dict_encoded.dictionary)
        cached_ids = self._ids[: len(matches)].filter(matches.is_valid())
        take_indices = np.full(len(dict_encoded.dictionary), -1)
        take_indices[matches.drop_null().to_numpy()] = np.arange(len(cached_ids))
        cache_misses = np.flatnonzero(take_indices < 0)
        take_indices[cache_misses] = len(cached_ids) + np.arange(len(cache_misses))

        new_words = dict_encoded.dictionary.take(cache_misses)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays([cached_ids, new_ids]).take(take_indices)
        if len(matches) == len(self._words) < _MAX_CACHED_WORDS:
            cacheable = np.flatnonzero(
                byte_lengths(new_words) <= _MAX_CACHED_WORD_BYTES
            )
            to_cache = cacheable[: _MAX_CACHED_WORDS - len(self._words)]
            self._words = pa.concat_arrays([self._words, new_words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return EncodedWords(words, ids.take(dict_encoded.indices), text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_stable = pc.match_substring_regex(words, _STABLE_WORD_PATTERN)
        unstable_words = words.filter(pc.invert(is_stable))
        parts = [
            self._encode_apart(unstable_words),
            self._encode_joined(words.filter(is_stable)),
        ]
        return pa.concat_arrays(parts).take(pc.sort_indices(pc.sort_indices(is_stable)))

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode words as concatenated text, at half the cost, and split the ids by byte length."""
        texts = (["".join(batch)] for batch in _iter_word_batches(words))
        results = (
            self.tokenizer.encode_batch_fast(t, add_special_tokens=False) for t in texts
        )
        ids = np.fromiter(
            chain.from_iterable(result.ids for (result,) in results), ID_TYPE
        )
        token_ends = sizes_to_offsets(self._token_bytes[ids])
        word_ends = sizes_to_offsets(byte_lengths(words) - 1)
        offsets = np.searchsorted(token_ends, word_ends)
        if offsets[-1] != len(ids) or not np.array_equal(
            token_ends[offsets], word_ends
        ):
            return self._encode_apart(words)
        return ids_to_binary(ids, offsets)

    def _encode_apart(self, words: pa.Array) -> pa.Array:
        ids, counts = [], []
        for batch in _iter_word_batches(words):
            result = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += result.ids
            counts += np.bincount(
                np.array(result.word_ids, int), minlength=len(batch)
            ).tolist()
        return ids_to_binary(np.array(ids, ID_TYPE), sizes_to_offsets(counts))


def _iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(words), _ENCODE_BATCH_SIZE):
        yield words[start : start + _ENCODE_BATCH_SIZE].to_numpy(
            zero_copy_only=False
        ).tolist()
