"""Run NumPy kernels over a DataFrame's text column in batches of bounded byte size."""

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimscope.llm.arrays import group_offsets, slice_by_weight
from claimscope.session import apply_runtime_defaults
from claimscope.shipping import ship_package

# Kernels allocate several per-byte or per-word arrays; at this size they fit in the CPU cache.
BATCH_BYTES = 1 << 19

# Per-row overhead added to the text size, so batches of empty texts are also bounded.
ROW_BYTES = 64


def text_bytes(column_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return (
        coalesce(col(column_name).cast("string"), lit(""))
        .cast("binary")
        .alias(column_name)
    )


def document_id() -> Column:
    """Cast the `doc_id` column to long."""
    return col("doc_id").cast("long").alias("doc_id")


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Convert lists, NumPy arrays or Arrow arrays to a record batch with the given schema."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def to_list_array(values: np.ndarray | pa.Array, sizes: Sequence[int]) -> pa.Array:
    """Build an Arrow list array from flat values and group sizes."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(sizes), pa.int32()), values)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded libraries from the garbage collection that runs after every Python task."""
    gc.freeze()


def add_kernel_columns(
    docs_df: DataFrame, kernel: Callable[[list[bytes]], Sequence], schema: str
) -> DataFrame:
    """Add the columns that `kernel` computes from the text, replacing any with the same names.

    Only the text column is sent to Python workers, and no shuffle is needed.
    """
    ship_package(apply_runtime_defaults(docs_df.sparkSession))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _freeze_worker_gc()
        for batch in batches:
            texts = batch.to_pylist()
            chunks = slice_by_weight(
                [len(text) + ROW_BYTES for text in texts], BATCH_BYTES
            )
            results = [
                to_record_batch(kernel(texts[chunk]), arrow_schema) for chunk in chunks
            ]
            yield pa.concat_batches(results).to_struct_array()

    # Wrap the UDF in a generator so a downstream filter cannot make Spark evaluate it twice.
    return docs_df.drop(*spark_schema.names).select(
        "*", inline(array(apply_kernel(text_bytes())))
    )


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a kernel that yields plain sequences of columns."""
    ship_package(apply_runtime_defaults(df.sparkSession))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches):
        _freeze_worker_gc()
        return (to_record_batch(columns, arrow_schema) for columns in kernel(batches))

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    kernel: Callable[[pa.Table], Sequence | None],
    schema: str,
) -> DataFrame:
    """Run `applyInArrow` with a kernel that returns a sequence of columns, or None for no rows."""
    ship_package(apply_runtime_defaults(df.sparkSession))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(group: pa.Table) -> pa.Table:
        _freeze_worker_gc()
        columns = kernel(group) or [[]] * len(arrow_schema)
        return pa.Table.from_batches([to_record_batch(columns, arrow_schema)])

    return df.groupBy(*group_keys).applyInArrow(apply_kernel, schema)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[list[tuple]]:
    """Yield a partition's columns as Python values, about `target_bytes` of `text` per batch."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        text_index = batch.schema.get_field_index("text")
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            rows.append(row)
            buffered_bytes += len(row[text_index]) + ROW_BYTES
            if buffered_bytes >= target_bytes:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))
