"""Tokenize a corpus efficiently by encoding each distinct word once and caching the result."""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from navloom.errors import ConfigurationError
from navloom.llm.arrays import sizes_to_offsets, from_list_array, to_list_array
from navloom.llm.texts import WHITESPACE, build_byte_table

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A worker evicts the newer half of its cache when the words and token ids exceed this size.
CACHE_BYTES = 32 * 2**20

# Maps a batch of texts to their token ids, as an Arrow array of int32 lists.
Encoder = Callable[[list[bytes]], pa.Array]

_WHITESPACE_BYTES = build_byte_table(WHITESPACE)
_LETTER_BYTES = build_byte_table(string.ascii_letters.encode())
_PUNCTUATION_BYTES = build_byte_table(b".,;:!?")

# Excludes bytes that may start whitespace (including non-ASCII whitespace) or a special token.
_WORD_START_BYTES = build_byte_table(
    [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3, *b"<["], negate=True
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(directory, name)


def split_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning the words and each text's offsets into them.

    Splits occur before the whitespace preceding a word, and between a letter and punctuation. The
    split is lossless, and common tokenizers never merge tokens across these boundaries.
    """
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])

    def byte_mask(byte_table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(byte_table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_mask(_WHITESPACE_BYTES)[:-1] & byte_mask(_WORD_START_BYTES)[1:]
    )
    is_boundary[1:-1] |= (
        byte_mask(_LETTER_BYTES)[:-1] & byte_mask(_PUNCTUATION_BYTES)[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, buffers
    ), np.searchsorted(boundaries, offsets)


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists within each segment delimited by ``offsets``."""
    values, value_offsets = from_list_array(lists)
    return to_list_array(values, value_offsets[offsets])


class WordCache:
    """A caching text encoder that calls the wrapped encoder only for uncached words."""

    def __init__(self, encode_words: Encoder, max_bytes: int = CACHE_BYTES) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: list[bytes]) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so keep the older half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary)
        # Growing the cache frees ever larger buffers, which Arrow would not return to the OS.
        pa.default_memory_pool().release_unused()
        return concat_lists(token_ids.take(dict_encoded.indices), offsets)

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def cache_per_worker(
    spark: SparkSession, factory: Callable, source: bytes | str
) -> Callable:
    """Return a getter for use in tasks that builds ``factory(source)`` once per Python worker.

    The source (a vocabulary) is broadcast, so its file need not exist on the executors. The built
    object may keep a cache, but results must not depend on it: a new worker starts with no state.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> object:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create
