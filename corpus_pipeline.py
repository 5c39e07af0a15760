"""From raw documents to packed training sequences: two filters, deduplication and packing.

Each stage takes the Spark session, the previous stage's output and the input data directory.
The classifiers are trained on the labelled documents in that directory, so upstream filtering does
not affect a later stage's predictions. The first three stages preserve all input columns,
regardless of their names or nulls. Texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from navloom.jobs.outputs import store_table
from navloom.llm import queries
from navloom.llm.near_duplicates import drop_near_duplicates
from navloom.llm.packing import pack_documents
from navloom.llm.training import DECISION_THRESHOLD
from navloom.llm.word_cache import vocabulary_path
from navloom.scratch import new_scratch_path, releasing
from navloom.session import (
    SMALL_BATCH_SETTINGS,
    build_session,
    with_default_settings,
    with_defaults,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the toxicity classifier predicts are non-toxic.

    Null or empty text is scored as having no terms. Duplicate rows are all kept or all dropped.
    """
    filtered_docs = docs.filter(
        queries.toxicity_model(spark, sf_dir).score() < DECISION_THRESHOLD
    )
    return with_default_settings(filtered_docs, SMALL_BATCH_SETTINGS)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score meets the decision threshold.

    Text that is null or has no words is dropped. Duplicate rows are all kept or all dropped.
    """
    filtered_docs = docs.filter(
        queries.quality_model(spark, sf_dir).score() >= DECISION_THRESHOLD
    )
    return with_default_settings(filtered_docs, SMALL_BATCH_SETTINGS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of at least 80% shingle similarity.

    Duplicate rows are kept once. Rows with no id or no words are not clustered and are always kept.
    """
    with with_defaults(spark, SMALL_BATCH_SETTINGS):
        return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    Every row is packed; null or empty text yields only the end token. Ties are broken by id.
    """
    pieces = pack_documents(docs, vocabulary_path(queries.PACKING_VOCABULARY))
    return queries.build_piece_manifest(pieces, "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each output is written under its stage name, in ``output_dir`` or the shared scratch directory.
    """
    output_path = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with with_defaults(spark, SMALL_BATCH_SETTINGS), releasing():
            docs = store_table(output_path, name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
