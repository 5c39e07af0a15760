"""Finding and hashing the words of many texts at once, on their UTF-8 bytes, inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from navloom.llm.arrays import (
    sizes_to_offsets,
    is_duplicated,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# A kernel gets about this much text at a time, which bounds its memory. No text is ever cut.
SLICE_BYTES = 2**20

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def utf8_bytes(text: Column | str) -> Column:
    """The bytes of a text column; none for a null."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    kernel: Callable[[list[bytes]], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """The column that a kernel computes from whole texts, with one value for each."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, slices(batch, slice_bytes))

    return arrow_udf(evaluate, result_type)(utf8_bytes(text))


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts of a binary array, in runs of about so many bytes."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1])
        if size >= slice_bytes:
            yield run
            run, size = [], 0
    if run:
        yield run


def build_byte_table(members: Iterable[int], *, negate: bool = False) -> bytes:
    """A translation table that turns the members into 1 and other bytes into 0, or the reverse."""
    chosen = set(members)
    return bytes((value in chosen) != negate for value in range(256))


WORD_BYTES = build_byte_table(WHITESPACE, negate=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where their salts are equal too."""
    return hashes + salts.astype(np.uint64) * _GOLDEN_RATIO_64


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        combined = combined * _GOLDEN_RATIO_64 + hashes[shift : shift + len(combined)]
    return mix64(combined)


def flag_repeated_ngrams(
    hashes: np.ndarray, owners: np.ndarray, width: int
) -> np.ndarray:
    """Flag the words that lie in a run of ``width`` words which their text has twice or more."""
    windows = ngram_hashes(hashes, width)
    whole = np.flatnonzero(owners[: len(windows)] == owners[width - 1 :])
    repeated = whole[
        is_duplicated(salt_hashes(windows[whole], owners[whole]), count_first=True)
    ]
    flags = np.zeros(len(hashes), bool)
    for shift in range(width):
        flags[repeated + shift] = True
    return flags


class TextBuffer:
    """Texts laid end to end in ``data``, with line breaks between and around them."""

    def __init__(self, texts: list[bytes]) -> None:
        # The last breaks allow reading eight bytes from any place in a text.
        self.data = b"\n".join([b"", *texts, b"\n" * 7])
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts]) + 1

    def translated(self, table: bytes) -> np.ndarray:
        """The table's entry for each byte."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, members: bytes = WORD_BYTES) -> Spans:
        """The longest runs of bytes of a class, which must leave out the line break."""
        inside = self.translated(members)
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2].copy(), edges[1::2]
        return Spans(
            self.data, starts, ends - starts, np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Spans:
    """Stretches of the bytes of :class:`Texts`; ``bounds`` says which belong to each text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text of each span."""
        return offsets_to_segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each span, which are read eight at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def read(places: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix64(eights[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)])

        sums = read(self.starts, self.lengths)
        long = np.flatnonzero(self.lengths > 8)
        n_more = (self.lengths[long] - 1) // 8
        span = np.repeat(long, n_more)
        skip = 8 * concat_ranges(1, n_more)
        more = mix64(
            salt_hashes(read(self.starts[span] + skip, self.lengths[span] - skip), skip)
        )
        sums[long] += segment_sums(more, sizes_to_offsets(n_more))
        return mix64(salt_hashes(sums, self.lengths))
