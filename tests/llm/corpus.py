"""Builders for small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.building import make_df

SYLLABLES = "ba be ché da do fu gä hi jo ka le mi no pu ra se ti vo wu zy".split()

# Column names that the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = (
    "block group kept key label levels n n_shingles host parent pool position root row rule score "
    "shard size slot start thread value verdict _spread code coded document dropped line lines "
    "place vector"
).split()

INVALID_VECTORS = [None, [None, 1.0], [math.nan, 1.0], [1.0, -math.inf]]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words, split into sentences and lines."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [16, 2, 1, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case (id, text) rows.

    Covers null, empty, blank, very short and very long texts, unusual characters, duplicate rows,
    and null or extreme ids.
    """
    rng = random.Random(1)
    duplicate_text = random_text(rng, 80)
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "x",
        "One two",
        "one  TWO\n",
        "\0 a\xa0b \x1c c É 😀",
    ]
    texts += [
        "é" * 30_000,
        "la " * 5000,
        random_text(rng, 60_000),
        duplicate_text,
        duplicate_text,
    ]
    rows = list(enumerate(texts))
    edge_id_rows = [
        (None, duplicate_text),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]
    return [*rows, rows[-1], *edge_id_rows]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of (id, text) rows, plus clashing columns that operators must tolerate."""
    return with_clashing_columns(make_df(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each column name that the operators use themselves."""
    return df.withColumns({name: lit("in the way") for name in CLASHING_COLUMNS})


def labels(spark: SparkSession, label_col: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, label) rows."""
    return with_clashing_columns(
        make_df(spark, f"doc_id bigint, {label_col} int", rows)
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (id, vector) rows, labelled with id modulo 3, or null if that is 0."""
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_clashing_columns(df).withColumn(
        "label", expr("nullif(pmod(vec_id, 3), 0)")
    )
