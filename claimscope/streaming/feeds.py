"""Utilities to read file streams, start streaming queries and backfill from a stored table."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from claimscope.schemas import TABLE_SCHEMAS
from claimscope.session import (
    run_concurrently,
    temporary_defaults,
    apply_runtime_defaults,
)
from claimscope.sources.commit_log import Batch
from claimscope.sources.files import resolve_hadoop_path, read_json
from claimscope.sources.scratch import scratch_path, scratch_scope

# State grows with history, so store it on disk in RocksDB and checkpoint only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Split each backfill chunk into enough files to balance load across cores, but avoid small files.
FILES_PER_CORE = 4
MIN_FILE_ROWS = 10_000


def read_feed(
    spark: SparkSession, input_dir: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of `table_name`."""
    reader = apply_runtime_defaults(spark).readStream.schema(TABLE_SCHEMAS[table_name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

    `write_batch` must be idempotent, since batches can be replayed. If `every` is set to a trigger
    interval such as '1 minute', the query runs until stopped. Otherwise it processes the available
    data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = read_json(batch_df.sparkSession, f"{checkpoint_dir}/metadata")["id"]
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, Batch(batch_id, stream_id))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with temporary_defaults(stream_df.sparkSession, STATE_DEFAULTS):
        return writer.option("checkpointLocation", checkpoint_dir).start()


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the batch where it first appears, with `aggregates` over that batch.

    `dropDuplicates` would shuffle all duplicates of a key to one task and keep an arbitrary row.
    This pre-aggregates duplicates before the shuffle and lets the caller choose among them.
    """
    # In a streaming query this is the batch timestamp, which stays the same on replay.
    batch_time = current_timestamp()
    grouped = stream_df.withColumn("_batch", batch_time).groupBy(*keys)
    aggregated_df = grouped.agg(
        *aggregates, (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return aggregated_df.filter("_is_new").drop("_is_new")


def backfill(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_chunks: int = 3,
) -> None:
    """Replay a stored table through a streaming job in `num_chunks` chunks, by `arrival_col` order.

    Rows are passed unchanged. The job restarts from its checkpoint for each chunk, as it would
    under a scheduler.
    """
    spark = df.sparkSession
    arrival = col(arrival_col)
    fractions = [i / num_chunks for i in range(num_chunks)]
    quantiles = percentile_approx(arrival.cast("bigint"), fractions, 100)
    lower_bounds, row_count = df.agg(quantiles, count("*")).first()
    splits = [
        lit(bound).cast(df.schema[arrival_col].dataType)
        for bound in (lower_bounds or [])[1:]
    ]
    # In a table sorted by arrival, a range spans few files; the job needs many for parallelism.
    num_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism * num_chunks
    rows_per_file = max(row_count // num_files + 1, MIN_FILE_ROWS)

    def write_chunk(path: str, lower: Column | None, upper: Column | None) -> None:
        chunk_df = df if lower is None else df.filter(arrival >= lower)
        chunk_df = chunk_df if upper is None else chunk_df.filter(arrival < upper)
        chunk_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)

    with scratch_scope(spark):
        chunks = {
            scratch_path(spark, "delivery"): bounds
            for bounds in pairwise([None, *splits, None])
        }
        run_concurrently(
            spark,
            *(partial(write_chunk, path, *bounds) for path, bounds in chunks.items()),
        )
        input_dir = scratch_path(spark, "inbox")
        fs, input_path = resolve_hadoop_path(spark, input_dir)
        fs.mkdirs(input_path)
        for i, path in enumerate(chunks):
            if not fs.rename(
                resolve_hadoop_path(spark, path)[1], input_path.suffix(f"/{i}")
            ):
                raise OSError(f"could not deliver {path} to {input_dir}")
            stream_df = spark.readStream.schema(df.schema).parquet(
                input_dir, recursiveFileLookup=True
            )
            start_query(stream_df).awaitTermination()
