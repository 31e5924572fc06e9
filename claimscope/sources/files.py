"""Small-file I/O and directory listings on any Hadoop-compatible file system (HDFS, S3, local)."""

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession

PARQUET_MAGIC = b"PAR1"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and folders that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at or under `path` is Parquet.

    Raises `ValueError` if there are no data files.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    for file in _iter_data_files(fs, fs.globStatus(hadoop_path) or ()):
        with closing(fs.open(file)) as stream:
            return bytes(stream.readNBytes(len(PARQUET_MAGIC))) == PARQUET_MAGIC
    raise ValueError(f"there is no data at {path}")


def _iter_data_files(fs: Any, statuses: Iterable) -> Iterator:
    """Recursively yield file paths from `statuses`, skipping hidden children as Spark does."""
    for status in statuses:
        if status.isFile():
            yield status.getPath()
        else:
            children = fs.listStatus(status.getPath())
            visible = (
                child for child in children if child.getPath().getName()[0] not in "_."
            )
            yield from _iter_data_files(fs, visible)


def require_safe_overwrite(path: str, df: DataFrame) -> None:
    """Raise `ValueError` unless `path` is unused or holds only previous output not read by `df`.

    Overwrite mode deletes the folder's contents, so a mistyped output path must be caught first.
    """
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    if not fs.exists(hadoop_path):
        return
    previous_output = set(list_matching_names(df.sparkSession, path + "/{part-*,_*}"))
    if len(fs.listStatus(hadoop_path)) > len(previous_output):
        raise ValueError(
            f"{path} holds files that are not earlier output, so it is not replaced"
        )
    if any(file.rpartition("/")[2] in previous_output for file in df.inputFiles()):
        raise ValueError(f"{path} is also an input, so it is not replaced")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(
    spark: SparkSession, path: str, document: Any, indent: int | None = 2
) -> None:
    """Write a small JSON document, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(document, indent=indent, default=str).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`."""
    return json.loads(read_bytes(spark, path))
