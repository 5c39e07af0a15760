"""Named queries that run the text operators over full tables in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    get,
    inline,
    length,
    lit,
    lower,
    posexplode,
    sha2,
    size,
    struct,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from navloom.llm.bit_sliced_search import search_top_k
from navloom.llm.byte_bpe import ByteBpe
from navloom.llm.chat_threads import build_conversations, render_chat
from navloom.llm.line_dedup import drop_common_lines
from navloom.llm.near_duplicates import find_near_duplicates
from navloom.llm.packing import pack_documents
from navloom.llm.quality_classifier import QualityModel, fit_quality_model
from navloom.llm.quality_rules import MAX_REPEAT_PCT, MIN_WORDS, apply_rules
from navloom.llm.sharding import shard_documents
from navloom.llm.toxicity import ToxicityModel, fit_toxicity
from navloom.llm.training import DECISION_THRESHOLD
from navloom.llm.url_filter import ALLOW, BLOCK, classify_urls
from navloom.llm.vector_codes import fit_codebooks
from navloom.llm.vectors import max_vector_length, is_valid_vector, levels, pad_vector
from navloom.llm.whitening import Whitening, fit_whitening
from navloom.llm.word_cache import vocabulary_path
from navloom.operators.joins import lookup
from navloom.scratch import materialize
from navloom.sources.parquet import table_path

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Static URL rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

# The fold held out from each classifier's training labels, as (number of folds, fold index).
QUALITY_HELD_OUT = (3, 1)
TOXICITY_HELD_OUT = (5, 0)

# Embeddings are quantised to integers before whitening: floor(component * scale) + offset.
WHITENING_SCALE, WHITENING_OFFSET = 64, 1_000_000


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels outside the held-out fold."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(*QUALITY_HELD_OUT))
    return fit_quality_model(read(spark, data_dir, "documents"), train_labels)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on the labels outside the held-out fold."""
    train_labels = read(spark, data_dir, "labels").filter(~_in_fold(*TOXICITY_HELD_OUT))
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    score = quality_model(spark, data_dir).score()
    return _with_predictions(
        read(spark, data_dir, "documents"), score, _in_fold(*QUALITY_HELD_OUT)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    score = toxicity_model(spark, data_dir).score()
    return _with_predictions(
        read(spark, data_dir, "documents"), score, _in_fold(*TOXICITY_HELD_OUT)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule and its verdict. Unmatched pages are allowed."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_structs))
        .toDF("host", "path", "verdict")
    )
    return classify_urls(read(spark, data_dir, "pages"), rules_df)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails either base rule, and ``kept``."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts_df = apply_rules(read(spark, data_dir, "documents"), report=metrics)
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PCT * n_words
    )
    return verdicts_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size.

    Adding a shard would move every boundary, so ``grown_shard`` is always null.
    """
    return shard_documents(read(spark, data_dir, "documents"), 16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, in reply order and with quotes removed."""
    return build_transcripts(read(spark, data_dir, "conversations"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantised inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return search_top_k(vectors, vectors.filter(col("vec_id") % 20 == 0), 20)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    documents = read(spark, data_dir, "documents")
    return build_piece_manifest(
        pack_documents(documents, vocabulary_path(PACKING_VOCABULARY))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component of near-duplicates (similarity >= 0.85)."""
    return find_near_duplicates(read(spark, data_dir, "documents"), similarity=0.85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    round_trip = (
        ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY)).round_trip().alias("coded")
    )
    token_ids = col("coded.ids")
    return (
        read(spark, data_dir, "documents")
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            size(token_ids).cast("long").alias("n_tokens"),
            sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias(
                "ids_sha256"
            ),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a digest of the rest."""
    deduplicated_df = drop_common_lines(
        read(spark, data_dir, "documents"), min_documents=10
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's top 32 whitened components, with diagnostics for the fit.

    ``deviation`` is n^2 times the squared distance from the mean, or null on 64-bit overflow.
    """
    valid_df = read(spark, data_dir, "embeddings").filter(is_valid_vector("embedding"))
    quantised = pad_vector(
        levels("embedding", WHITENING_SCALE), max_vector_length(valid_df, "embedding")
    )
    shifted = transform(quantised, lambda x: x + WHITENING_OFFSET)
    vectors = materialize(valid_df.select("vec_id", shifted.alias("embedding")))
    whitening = fit_whitening(vectors, n_components=32)

    whitened_df = vectors.select(
        "vec_id",
        _scaled_squared_deviation(whitening),
        whitening.apply().alias("vector"),
    )
    explained = lit(whitening.explained.tolist()).cast("array<double>")
    return whitened_df.select(
        "*", posexplode("vector").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(explained, "place").alias("explained"),
        lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code, its error, its label's error and a codebook digest."""
    vectors = read(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors, scale=256, n_parts=16, n_entries=64, n_rounds=2)
    # Wrap the label in a struct to make the join null-safe.
    columns = (
        "vec_id",
        struct("label").alias("label"),
        codebooks.encode().alias("coded"),
    )
    encoded_df = materialize(
        vectors.filter(is_valid_vector("embedding")).select(*columns)
    )
    label_errors_df = materialize(
        encoded_df.groupBy("label").agg(F.sum("coded.error").alias("label_error"))
    )
    codebooks_csv = ",".join(map(str, codebooks.entries.flat))
    return lookup(encoded_df, label_errors_df, ["label"]).select(
        "vec_id",
        lower(F.hex("coded.code")).alias("code"),
        "coded.error",
        "label_error",
        lit(hashlib.sha256(codebooks_csv.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def build_transcripts(messages: DataFrame) -> DataFrame:
    """Group messages into conversations, each with its own turn numbers and rendered text.

    The first ``context_length`` characters repeat the context that a branch replies to, and should
    be masked out of the training loss.
    """
    context = render_chat("context")
    transcript_columns = {
        "turns": col("messages.turn"),
        "text": concat(context, render_chat("messages")),
        "context_length": length(context),
    }
    return (
        build_conversations(messages)
        .withColumns(transcript_columns)
        .drop("context", "messages")
    )


def build_piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each packed piece's source, position and token id checksum, plus any extra columns."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _scaled_squared_deviation(whitening: Whitening) -> Column:
    n = lit(whitening.n)
    sums = lit(whitening.sums.tolist()).cast("array<long>")
    diffs = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(x, n), s)
    )
    zero = lit(0).cast("long")
    sum_of_squares = aggregate(
        diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    return sum_of_squares.alias("deviation")


def _in_fold(n_folds: int, fold: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def _with_predictions(
    documents: DataFrame, score: Column, held_out: Column
) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
