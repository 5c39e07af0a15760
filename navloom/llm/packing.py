"""Pack documents into full training sequences with balanced training cost.

Attention does not cross document boundaries, so a piece of n tokens costs n for the dense layers
plus a term quadratic in n, and two full sequences can differ widely in cost. Documents are hash
partitioned into pools. Within each pool, pieces are assigned longest first to the lowest-cost
sequence with enough remaining capacity.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from navloom.llm.arrays import sizes_to_offsets, from_list_array, to_list_array
from navloom.llm.texts import utf8_bytes
from navloom.llm.word_cache import Encoder, WordCache, cache_per_worker
from navloom.operators.joins import lookup
from navloom.scratch import materialize

# Target text size per pool. Only a pool's unused capacity, less than one sequence, becomes padding.
POOL_BYTES = 4 * 2**20

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " cost double, token_ids binary"
)

# Added to each document's size estimate to bound the row count in a pool of short documents.
_ROW_OVERHEAD_BYTES = 512

# A pool that reaches this multiple of its target size, e.g. from very long texts, is packed in chunks.
_MAX_OVERFILL = 4

_POOLS_PER_TASK = 4

# Copies of a heavily duplicated row are salted into this many buckets for each pool they fill.
_BUCKETS_PER_POOL = 8

# Words per tokenizer call, which bounds the memory used by its output.
_WORDS_PER_CALL = 128

# Per-word tokenization is used only if it gives the same ids for this text as tokenizing it whole.
_PROBE_TEXT = b"It's  one of the  words,\n\n of 12345 in\tall.\nAnd \r\n so on . . . "


class Piece(NamedTuple):
    """A slice of ``length`` tokens from ``start`` in a document, placed at ``offset`` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    sequence_length: int = 2048,
    end_id: int = 1,
    model_width: int = 1024,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack the tokens. Return one row per piece.

    ``start`` is the piece's token position in its document, and ``offset`` its position in the
    sequence. ``token_ids`` holds little-endian uint32 values. Every token is in exactly one piece.

    A null or empty text yields only the end token, and a long text is split into as many pieces as
    needed. Every row is packed, including duplicates and rows with a null id. Ties in piece length
    are broken by id, so the result does not depend on input partitioning. Duplicate texts are
    spread across pools, even if they share an id, and an oversized pool is packed in chunks.
    Other columns are ignored, and empty input gives empty output.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        get_encoder = cache_per_worker(
            documents.sparkSession, _build_encoder, file.read()
        )
    texts = documents.select(
        col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    )
    texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
    bucket_stats = materialize(
        texts.groupBy("lot", _estimated_row_bytes().alias("size")).count()
    )
    (n_bytes,) = bucket_stats.agg(F.sum(col("size") * col("count"))).first()
    n_pools = (n_bytes or 0) // pool_bytes + 1

    def pack_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for batch in _coalesce_batches(batches, _MAX_OVERFILL * pool_bytes):
            ids, doc_offsets = from_list_array(get_encoder()(batch["text"].to_pylist()))
            ids, n_tokens = (
                np.insert(ids, doc_offsets[1:], end_id).astype("<u4"),
                np.diff(doc_offsets) + 1,
            )
            pieces = pack_balanced(n_tokens.tolist(), sequence_length, model_width)
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            flat_starts = sizes_to_offsets(n_tokens)[document] + start
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(document),
                    "start": start,
                    "length": length,
                    "doc_tokens": n_tokens[document],
                    "sequence_id": (n_sequences + sequence) * n_pools
                    + batch["pool"][0].as_py(),
                    "offset": offset,
                    "cost": training_cost(length, model_width),
                    "token_ids": [
                        ids[i : i + n].tobytes() for i, n in zip(flat_starts, length)
                    ],
                }
            )
            n_sequences += sequence.max() + 1

    pooled = _salt_oversized_buckets(texts, bucket_stats, pool_bytes).withColumn(
        "pool", pmod("lot", n_pools)
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    partitioned = pooled.drop("lot").repartition(
        max(parallelism, n_pools // _POOLS_PER_TASK), "pool"
    )
    ordered = partitioned.sortWithinPartitions("pool", asc_nulls_last("doc_id"), "text")
    return ordered.groupBy("pool").applyInArrow(pack_pool, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``token_ids`` and its pieces' doc ids and lengths."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("cost").alias("cost")
    )
    concatenated = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(concatenated, 4 * sequence_length, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        "cost",
    )


def training_cost(n_tokens: int | np.ndarray, model_width: int) -> float | np.ndarray:
    """Return the cost of a piece, in units of the dense-layer cost of one token.

    A layer of width d takes 24 d^2 operations per token and 4 d per pair of tokens.
    """
    return n_tokens + n_tokens**2 / (6 * model_width)


def pack_balanced(lengths: list[int], capacity: int, model_width: int) -> list[Piece]:
    """Pack documents of the given lengths into the minimum number of sequences.

    The longest pending document goes to the lowest-cost sequence it fits in. If it fits in none, it
    is split to fill the sequence with the most free space, and the remainder is requeued.
    """
    n_sequences = -(-sum(lengths) // capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    pending = sorted((-length, document) for document, length in enumerate(lengths))
    # Lengths are non-increasing, so a sequence with space for one document has space for any later one.
    space_heap = [(-capacity, sequence) for sequence in range(n_sequences)]
    cost_heap: list[tuple[float, int]] = []
    pieces = []
    while pending:
        neg_remaining, document = heapq.heappop(pending)
        remaining = -neg_remaining
        while space_heap and -space_heap[0][0] >= remaining:
            _, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (costs[sequence], sequence))
        _, sequence = heapq.heappop(cost_heap or space_heap)
        length, offset = (
            min(remaining, free_space[sequence]),
            capacity - free_space[sequence],
        )
        pieces.append(
            Piece(document, lengths[document] - remaining, length, sequence, offset)
        )
        free_space[sequence] -= length
        costs[sequence] += training_cost(length, model_width)
        if free_space[sequence]:
            heapq.heappush(space_heap, (-free_space[sequence], sequence))
        if remaining > length:
            heapq.heappush(pending, (length - remaining, document))
    return pieces


def _estimated_row_bytes() -> Column:
    return F.length("text").cast("long") + _ROW_OVERHEAD_BYTES


def _salt_oversized_buckets(
    texts: DataFrame, bucket_stats: DataFrame, pool_bytes: int
) -> DataFrame:
    """Salt the bucket key (``lot``) of identical rows that together exceed the size of a pool."""
    count, first_copy = col("count"), col("first")
    oversized = bucket_stats.filter((count > 1) & (count * col("size") > pool_bytes))
    if oversized.isEmpty():
        return texts
    oversized = materialize(oversized)
    row_counts = (
        lookup(texts, oversized, ["lot"], "left_semi").groupBy(*texts.columns).count()
    )
    rows_per_bucket = ceil(pool_bytes / _BUCKETS_PER_POOL / _estimated_row_bytes())
    copy_ranges = row_counts.withColumn(
        "first", explode(F.sequence(lit(0), count - 1, rows_per_bucket))
    )
    n_tasks = texts.sparkSession.sparkContext.defaultParallelism
    copy_index = explode(
        F.sequence(first_copy, least(first_copy + rows_per_bucket, count) - 1)
    )
    exploded = copy_ranges.repartition(n_tasks, "lot", first_copy).withColumn(
        "copy", copy_index
    )
    salted = exploded.withColumn("lot", xxhash64("lot", first_copy)).select(
        *texts.columns
    )
    return lookup(texts, oversized, ["lot"], "left_anti").union(salted)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = functools.partial(_tokenize, tokenizer)
    word_encoder = WordCache(text_encoder)
    return (
        word_encoder
        if word_encoder([_PROBE_TEXT]).equals(text_encoder([_PROBE_TEXT]))
        else text_encoder
    )


def _tokenize(tokenizer: Tokenizer, texts: list[bytes]) -> pa.Array:
    """Tokenize each text independently, batching them as pretokenized words to reduce calls."""
    ids, counts = [], []
    for start in range(0, len(texts), _WORDS_PER_CALL):
        words = [
            text.decode(errors="replace")
            for text in texts[start : start + _WORDS_PER_CALL]
        ]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.int32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        )
    return to_list_array(np.concatenate(ids), sizes_to_offsets(np.concatenate(counts)))
