"""Streaming jobs that read Parquet files from the `inbox` directory.

With a trigger interval in `every`, such as '1 minute', a job runs until stopped. Otherwise it
processes the available files and exits, and the next run resumes from the checkpoint.
`max_files` limits the number of files per micro-batch.
"""

from pyspark.sql import SparkSession

from claimscope.claims.pseudonyms import Pseudonyms
from claimscope.detection.flags import Assessor, open_flag_store, summarize_flags
from claimscope.jobs import JobResult
from claimscope.sources.tables import load_table
from claimscope.streaming.cleaning import open_cleaned_table, start_cleaning_stream
from claimscope.streaming.feeds import read_feed
from claimscope.streaming.flagging import write_flag_stream
from claimscope.streaming.volumes import (
    FacilityActivity,
    FacilityVolume,
    MemberFrequency,
)

STREAM_METRICS = {
    "facility-volume": FacilityVolume,
    "member-frequency": MemberFrequency,
    "facility-activity": FacilityActivity,
}


def stream_clean(
    spark: SparkSession,
    inbox: str,
    output: str,
    *,
    hash_length: int = 12,
    salt_variable: str | None = None,
    every: str | None = None,
    max_files: int = 0,
) -> JobResult:
    """Clean and deduplicate incoming export rows into the table at `output`."""
    raw_df = read_feed(spark, inbox, "raw_claims", max_files)
    start_cleaning_stream(
        raw_df, output, every, Pseudonyms(hash_length, salt_variable)
    ).awaitTermination()
    return JobResult(open_cleaned_table(spark, output).read(), {"output": output})


def stream_flags(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    store: str,
    *,
    model_dir: str | None = None,
    profiles_dir: str | None = None,
    configured_rules: bool = False,
    every: str | None = None,
    max_files: int = 0,
) -> JobResult:
    """Assess incoming claim saves with rules and an optional model, and update the flag store."""
    assessor = Assessor.load(spark, data_dir, model_dir, profiles_dir, configured_rules)
    flag_store = open_flag_store(
        spark, store, earlier=load_table(spark, data_dir, "fraud_flags")
    )
    saves_df = read_feed(spark, inbox, "claim_saves", max_files)
    write_flag_stream(saves_df, assessor, flag_store, every).awaitTermination()
    return JobResult(
        summarize_flags(flag_store.read(), configured_rules), {"store": store}
    )


def stream_counts(
    spark: SparkSession,
    measure: str,
    inbox: str,
    output: str,
    *,
    every: str | None = None,
    max_files: int = 0,
) -> JobResult:
    """Update 'facility-volume', 'member-frequency' or 'facility-activity' from incoming saves."""
    if measure not in STREAM_METRICS:
        raise ValueError(
            f"measure must be one of {', '.join(STREAM_METRICS)}, got {measure!r}"
        )
    metric = STREAM_METRICS[measure](spark, output)
    metric.start(
        read_feed(spark, inbox, "claim_saves", max_files), every
    ).awaitTermination()
    return JobResult(metric.read(), {"output": output})
