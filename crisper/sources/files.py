"""File utilities for any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Writer options for text files. Gzip is portable; Snappy is faster and suits files only Spark reads.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
SNAPPY = {"compression": "snappy"}
# Limit file size because each compressed file is read by a single task.
MAX_ROWS_PER_FILE = 1_000_000


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Recursively list data files with their `path`, `length` and `modificationTime`."""
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True).drop(
        "content"
    )


def fingerprint(spark: SparkSession, pattern: str) -> str:
    """Hash file metadata at or below the matching paths to detect added or rewritten files."""
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return str(
        list_data_files(spark, glob_paths(spark, pattern))
        .agg(F.bit_xor(file_hash))
        .first()[0]
    )


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes under `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return 0, 0
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_metadata(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON value, such as the progress of a run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Return the value written by `write_metadata`, or None if the file is missing or truncated."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
