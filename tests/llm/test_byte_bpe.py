"""Tests for byte-level BPE against tiktoken, using synthetic texts and vocabularies."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from navloom.llm import byte_bpe
from navloom.llm.queries import BYTE_VOCABULARY
from navloom.llm.word_cache import vocabulary_path
from tests.comparing import assert_rows_equal, explain_plan, collect_rows
from tests.llm.corpus import edge_case_rows, documents

TEXT_FRAGMENTS = [*"aA1.,'!é世😀_ \n\t\r\x0b\x1c\x85\xa0 \u3000“«"]
TEXT_FRAGMENTS += ["'s", "'ll", " the", "<|endoftext|>"]


def library_encoder(rank_file: bytes):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    pattern = byte_bpe.SPLIT_PATTERN
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_rank_file(tokens: list[bytes]) -> bytes:
    return b"".join(
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )


@pytest.fixture(scope="module")
def encoders():
    rank_file = Path(vocabulary_path(BYTE_VOCABULARY)).read_bytes()
    return byte_bpe._Codec(rank_file), library_encoder(rank_file)


@pytest.fixture(scope="module")
def bpe(spark):
    return byte_bpe.ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY))


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_tiktoken_and_round_trips(encoders, texts):
    codec, reference_encode = encoders
    ids = codec.encode([text.encode() for text in texts])
    assert ids.to_pylist() == [reference_encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(25))
def test_encoding_matches_tiktoken_with_shuffled_merge_ranks(seed):
    rng = random.Random(seed)
    merged_tokens = {bytes(rng.choices(b"aab", k=rng.randint(2, 6))) for _ in range(50)}
    single_bytes = [bytes([value]) for value in range(256)]
    rank_file = make_rank_file(
        single_bytes + rng.sample(sorted(merged_tokens), len(merged_tokens))
    )
    texts = [
        "".join(rng.choices("aaaab ", k=rng.randint(0, 60))) for _ in range(200)
    ] + ["a" * 99]
    ids = byte_bpe._Codec(rank_file).encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(library_encoder(rank_file), texts))


def test_edge_case_rows_round_trip_without_shuffle(spark, bpe, encoders):
    rows = edge_case_rows()
    expected = [
        (doc_id, encoders[1](text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    encoded_df = documents(spark, rows).select("doc_id", bpe.encode().alias("ids"))
    assert_rows_equal(encoded_df.withColumn("decoded", bpe.decode("ids")), expected)
    round_trip_df = documents(spark, rows).select(
        "doc_id", bpe.round_trip().alias("coded")
    )
    assert_rows_equal(round_trip_df.select("doc_id", "coded.*"), expected)
    assert "Exchange" not in explain_plan(round_trip_df)
    assert not documents(spark, []).select(bpe.round_trip()).collect()


def test_preserves_invalid_utf8_and_skips_invalid_token_ids(spark, bpe):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF20C3') AS text").select(
        bpe.round_trip()["decoded"]
    )
    assert collect_rows(invalid_utf8_df) == [(b"a\xff \xc3",)]
    ids_df = spark.sql("VALUES (array(64, NULL, -1, 999999, 65)), (NULL), (array())")
    assert collect_rows(ids_df.select(bpe.decode("col1"))) == [(b"ab",), (b"",), (b"",)]


def test_rejects_vocabulary_with_missing_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(make_rank_file([b"a", b"b"]))
    with pytest.raises(ValueError, match="every byte"):
        byte_bpe.ByteBpe(spark, str(tmp_path / "ranks"))
