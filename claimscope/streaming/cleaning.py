"""Streaming job that cleans and deduplicates incoming export rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, isnull, lag, lit
from pyspark.sql.streaming import StreamingQuery

from claimscope.claims.cleaning import filter_currency, finalize_claims, prepare_claims
from claimscope.claims.pseudonyms import Pseudonyms
from claimscope.functions.text import row_digest
from claimscope.schemas import CLEANED_TYPES, to_ddl
from claimscope.sources.commit_log import Batch, CommitLog
from claimscope.streaming.feeds import deduplicate_stream, start_stream


def open_cleaned_table(spark: SparkSession, path: str) -> CommitLog:
    """Open the table written by `start_cleaning_stream`."""
    return CommitLog(spark, path, to_ddl(CLEANED_TYPES))


def start_cleaning_stream(
    raw_df: DataFrame,
    path: str,
    trigger_interval: str | None = None,
    pseudonyms: Pseudonyms = Pseudonyms(),
) -> StreamingQuery:
    """Append cleaned claims to the table at `path`, deduplicating across all micro-batches.

    Duplicates can arrive months later, so there is no watermark. The state store holds only a
    digest of each pseudonymized claim, and the cost per batch is independent of history size.
    `row_id` must be unique across the entire stream.
    """
    table = open_cleaned_table(raw_df.sparkSession, path)
    pseudonyms.require_for(raw_df.sparkSession, path).save(raw_df.sparkSession, path)
    # The stateful operator and the sink share this shuffle, so a batch is scanned and parsed once.
    prepared_df = prepare_claims(
        filter_currency(raw_df), hasher=pseudonyms
    ).repartition("row_id")
    dedup_columns = {
        name: sql_type for name, sql_type in prepared_df.dtypes if name != "row_id"
    }
    digests_df = prepared_df.select("row_id", row_digest(dedup_columns).alias("digest"))
    deduplicated_df = deduplicate_stream(
        digests_df, ["digest"], F.min("row_id").alias("row_id")
    )

    # Full claim rows bypass the state store and are matched to first-occurrence markers by ID.
    # Both sides are co-partitioned on `row_id`, so this needs no additional shuffle.
    markers_df = deduplicated_df.select(
        "row_id", lit(True).alias("is_original")
    ).repartition("row_id")
    marker_first_window = Window.partitionBy("row_id").orderBy(
        desc_nulls_last("is_original")
    )
    is_first_occurrence = isnull("is_original") & lag("is_original").over(
        marker_first_window
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_claims_df = batch_df.withColumn("keep", is_first_occurrence).filter("keep")
        table.append(finalize_claims(new_claims_df.drop("keep", "is_original")), batch)

    # Markers must come first in the union; otherwise Spark does not reuse the claims' shuffle.
    combined_df = markers_df.unionByName(prepared_df, allowMissingColumns=True)
    return start_stream(
        combined_df, write_batch, f"{path}/_checkpoint", trigger_interval
    )
