"""Directory listing, file stream and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.streaming import DataStreamReader

# By default, a file stream ignores new files that are over a week older than the newest file.
MAX_FILE_AGE = "36500d"


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten."""
    files_df = spark.read.format("binaryFile").load(list(paths))
    (digest,) = files_df.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return str(digest)


def get_delivery_id(spark: SparkSession, path: str) -> str:
    """Build a delivery identifier from the qualified path and the fingerprint of its files."""
    return f"{qualify_path(spark, path)} {fingerprint_paths(spark, [path])}"


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file, or an empty string if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
