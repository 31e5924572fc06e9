"""Final states of the streaming jobs, backfilled from stored tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.detection.events import Lookups
from claimscope.detection.flags import Assessor, open_flag_store, summarize_flags
from claimscope.detection.rules import RuleTable
from claimscope.plans import inputs
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import load_table
from claimscope.streaming.cleaning import open_cleaned_table, start_cleaning_stream
from claimscope.streaming.feeds import backfill
from claimscope.streaming.flagging import write_flag_stream
from claimscope.streaming.volumes import (
    FacilityActivity,
    FacilityVolume,
    MemberFrequency,
)


def _run_flag_stream(
    spark: SparkSession, data_dir: str, assessor: Assessor
) -> DataFrame:
    store = open_flag_store(
        spark, scratch_path(spark, "flags"), load_table(spark, data_dir, "fraud_flags")
    )
    saves = load_table(spark, data_dir, "claim_saves")
    backfill(
        saves, "received_at", lambda feed: write_flag_stream(feed, assessor, store)
    )
    return summarize_flags(store.read(), with_rule_ids=assessor.rule_table is not None)


def _run_count_stream(
    spark: SparkSession, data_dir: str, aggregator_cls: type
) -> DataFrame:
    aggregator = aggregator_cls(spark, scratch_path(spark, "counts"))
    backfill(
        load_table(spark, data_dir, "claim_saves"), "received_at", aggregator.start
    )
    return aggregator.read()


def stream_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stream and return its output table, deduplicated across micro-batches."""
    path = scratch_path(spark, "cleaned")
    backfill(
        inputs.raw_export(spark, data_dir),
        "row_id",
        lambda feed: start_cleaning_stream(feed, path),
    )
    return open_cleaned_table(spark, path).read()


def stream_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every save through the built-in rules and return the flag store."""
    return _run_flag_stream(spark, data_dir, Assessor.load(spark, data_dir))


def flag_with_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every save through the administrator-configured rules and return the flag store."""
    configs = load_table(spark, data_dir, "rule_configs")
    rule_table = RuleTable(configs, inputs.invoice_benchmarks(spark, data_dir))
    lookups = Lookups.load(spark, data_dir, codes_only=True)
    return _run_flag_stream(spark, data_dir, Assessor(lookups, rule_table=rule_table))


def stream_score_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every save through the rules and model and return the flag store."""
    _, model_dir, profiles_dir = inputs.build_scoring_artifacts(spark, data_dir)
    return _run_flag_stream(
        spark, data_dir, Assessor.load(spark, data_dir, model_dir, profiles_dir)
    )


def stream_provider_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling 30-day claim counts per facility, including late-arriving saves."""
    return _run_count_stream(spark, data_dir, FacilityVolume)


def stream_member_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each claim's 90-day member claim count, applying member and date corrections."""
    return _run_count_stream(spark, data_dir, MemberFrequency)


def stream_windowed_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count saves per facility in sliding seven-day windows, allowing two days of lateness."""
    return _run_count_stream(spark, data_dir, FacilityActivity)
