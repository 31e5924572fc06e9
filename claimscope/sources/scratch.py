"""Scratch storage for intermediate results that must survive executor loss.

Reused results are materialized as Parquet under `spark.checkpoint.dir`. Unlike caching, this needs
no recomputation when an executor is lost. Unlike an RDD checkpoint, it supports column pruning and
gives the optimizer accurate size statistics.

Each Python process uses its own subfolder, which is deleted when Spark exits.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from claimscope.session import is_local, temporary_defaults
from claimscope.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC = "spark.sql.parquet.compression.codec"
MAX_PINNED_ROWS = 2_000

_process_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimscope-"))
    return sc.getCheckpointDir()


def get_process_folder(spark: SparkSession) -> str:
    """Return the fully qualified URI of this process's subfolder in the shared folder."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _process_folders:
        folder = f"{shared_folder}/claimscope-{uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_folders[shared_folder] = fs.makeQualified(hadoop_path).toString()
    return _process_folders[shared_folder]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{_scope_folder.get() or get_process_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Required for long-running streams."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses Zstandard compression unless the session sets a codec."""
    codec = rows.sparkSession.conf.get(PARQUET_CODEC, None) or "zstd"
    return rows.write.options(
        **{"compression": codec, "parquet.compression.codec.zstd.level": "1"}
    )


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet to `path`, which must not exist, and read them back."""
    parquet_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write `rows` to scratch storage and return a DataFrame backed by the written files."""
    return write_and_reload(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a `scratch_scope` for large steps that also cleans up shuffle files after each query.

    Yields a replacement for `materialize`, for results that must outlive the block.
    """
    results_path = scratch_path(spark, "results")
    with scratch_scope(spark), temporary_defaults(spark, {SHUFFLE_CLEANUP: "true"}):
        yield lambda rows, label: write_and_reload(
            rows, f"{results_path}/{label}-{uuid4().hex}"
        )


def pin(rows: DataFrame, label: str = "table") -> DataFrame:
    """Collect a typically small result into a local relation, or `materialize` it if too large."""
    head = rows.limit(MAX_PINNED_ROWS + 1).toArrow()
    if head.num_rows > MAX_PINNED_ROWS:
        return materialize(rows, label)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    columns = [pa.array(column) for column in zip(*rows)]
    return spark.createDataFrame(pa.table(columns, names=schema.names), schema)
