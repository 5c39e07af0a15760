"""Remove boilerplate lines shared by many documents (e.g. menus, footers) using Spark expressions.

Lines are exploded, normalised and hashed, and distinct documents are counted per hash. That step
uses only hashes and positions. Each document is then joined to its list of positions to drop and
rebuilt from the remaining lines, so its text is shuffled at most once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    size,
    split,
    xxhash64,
)

from navloom.llm.columns import ascii_lower, drop_positions
from navloom.llm.texts import WHITESPACE
from navloom.operators.joins import lookup
from navloom.scratch import materialize

# Use a 128-bit hash: at a trillion lines, 64-bit collisions would wrongly flag some as common.
_LINE_KEY = ("hash_high", "hash_low")

# Documents are keyed by id. The text hash distinguishes rows with duplicate or null ids.
_ROW_KEY = ("document", "text_hash")


def drop_common_lines(
    documents: DataFrame, *, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Drop common lines, returning ``doc_id``, ``text``, the original ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. Each line's key is formed by trimming ASCII whitespace and
    lowercasing ASCII letters. A line is dropped everywhere if its key has at least ``min_length``
    code points and occurs in at least ``min_documents`` documents. Other lines are unchanged.

    Null or empty text counts as one empty line, and text with every line dropped becomes empty.
    Identical texts with different ids are separate documents. Rows with the same id count as one
    document, as do rows with a null id and the same text; each still produces its own output row.
    Other columns are ignored, and empty input stays empty.
    """
    rows = _with_row_key(documents)
    line_hashes = materialize(_explode_line_hashes(rows, min_length))
    common_lines = materialize(_find_common_lines(line_hashes, min_documents))
    lines_to_drop = lookup(line_hashes, common_lines, _LINE_KEY, "left_semi").groupBy(
        *_ROW_KEY
    )
    lines_to_drop = materialize(
        lines_to_drop.agg(collect_set("position").alias("dropped"))
    )

    lines, dropped = col("lines"), col("dropped")
    return (
        lookup(rows, lines_to_drop, _ROW_KEY, "left")
        .select("doc_id", _split_lines().alias("lines"), dropped)
        .select(
            "doc_id",
            array_join(drop_positions(lines, dropped), "\n").alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(dropped), lit(0)).cast("long").alias("n_dropped"),
        )
    )


def _split_lines() -> Column:
    return split("text", "\n")


def _with_row_key(documents: DataFrame) -> DataFrame:
    doc_id = col("doc_id")
    text = coalesce("text", lit(""))
    doc_key = coalesce(doc_id.cast("long"), xxhash64(text))
    return documents.select(doc_id, text, doc_key, xxhash64(text)).toDF(
        "doc_id", "text", *_ROW_KEY
    )


def _explode_line_hashes(rows: DataFrame, min_length: int) -> DataFrame:
    """Return the hash and ``position`` of each line whose key meets ``min_length``."""
    lines = rows.select(*_ROW_KEY, posexplode(_split_lines()).alias("position", "line"))
    stripped = btrim("line", lit(WHITESPACE.decode()))
    keys = lines.filter(length(stripped) >= min_length).withColumn(
        "key", ascii_lower(stripped)
    )
    hashes = [
        xxhash64(lit(seed), "key").alias(name) for seed, name in enumerate(_LINE_KEY)
    ]
    return keys.select(*_ROW_KEY, "position", *hashes)


def _find_common_lines(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return the hashes of lines that occur in at least ``min_documents`` documents.

    Spark first partitions the distinct count by line and document, so no line becomes a hot key.
    """
    counts = line_hashes.groupBy(*_LINE_KEY).agg(
        count_distinct("document").alias("n_documents")
    )
    return counts.filter(col("n_documents") >= min_documents).select(*_LINE_KEY)
