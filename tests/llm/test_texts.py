"""Tests for vectorised word splitting and hashing against plain Python, using synthetic texts."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from navloom.llm.texts import TextBuffer, flag_repeated_ngrams, slices
from navloom.llm.word_cache import WordCache, split_words

BYTE_FRAGMENTS = [
    b"a",
    b"b",
    b"\0",
    b" ",
    b"\n",
    b"\t\r",
    b".",
    b"abcdefgh",
    "é\xa0".encode(),
]
BATCHES = st.lists(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join), min_size=1
)


@given(BATCHES)
def test_hashes_are_equal_iff_words_are_equal(texts):
    spans = TextBuffer(texts).words()
    words = [word for text in texts for word in text.split()]
    assert spans.counts().tolist() == [len(text.split()) for text in texts]
    hashes = spans.hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(BATCHES)
def test_repeated_ngrams_do_not_cross_text_boundaries(texts):
    expected = []
    for words in map(bytes.split, texts):
        bigrams = list(zip(words, words[1:]))
        starts = {
            start
            for start, bigram in enumerate(bigrams)
            if Counter(bigrams)[bigram] > 1
        }
        expected += [bool({i, i - 1} & starts) for i in range(len(words))]
    spans = TextBuffer(texts).words()
    assert flag_repeated_ngrams(spans.hashes(), spans.owners(), 2).tolist() == expected


@given(BATCHES)
def test_splitting_and_slicing_are_lossless(texts):
    words, offsets = split_words(texts)
    assert [
        b"".join(words[start:end].to_pylist())
        for start, end in zip(offsets, offsets[1:])
    ] == texts
    assert [text for chunk in slices(pa.array(texts), 20) for text in chunk] == texts


def test_word_cache_encodes_each_word_once_and_handles_overflow():
    encoded_words = []

    def encode_as_bytes(words):
        encoded_words.extend(words)
        return pa.array(map(list, words), pa.list_(pa.int32()))

    batches = [[b"a b c", b""], [b"a c d"], [b" e f g h b"], [b"a b h"]]
    for max_bytes, expect_reencoding in ((10_000, False), (40, True)):
        encoded_words.clear()
        encode = WordCache(encode_as_bytes, max_bytes)
        for texts in batches:
            assert encode(texts).to_pylist() == [list(text) for text in texts]
        assert (len(encoded_words) > len(set(encoded_words))) == expect_reencoding
