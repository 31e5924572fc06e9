"""Jobs that read and update the flag store and the override log.

`data_dir` contains the platform's tables, which provide the initial flags and overrides. Once
these jobs have created their own `store` and `log`, pass those paths to read the current state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimscope.detection import exports
from claimscope.detection.flags import Assessor, open_flag_store, summarize_flags
from claimscope.detection.review import (
    validate_override_requests,
    find_false_positives,
    build_override_records,
    build_review_queue,
    triage_claims,
)
from claimscope.jobs import JobResult
from claimscope.schemas import TABLE_SCHEMAS
from claimscope.sources.commit_log import CommitLog
from claimscope.sources.files import require_safe_overwrite
from claimscope.sources.scratch import materialize, scratch_scope
from claimscope.sources.tables import load_table, write_claims

OVERRIDE_LOG_SCHEMA = f"{TABLE_SCHEMAS['reviewer_overrides']}, request_id bigint"
REJECTED_REQUEST_SCHEMA = f"{TABLE_SCHEMAS['reviewer_decisions']}, outcome string"


def open_override_log(spark: SparkSession, log: str) -> CommitLog:
    """Open the override log that `record_decisions` maintains under `log`."""
    return CommitLog(spark, f"{log}/overrides", OVERRIDE_LOG_SCHEMA)


def load_current_flags(
    spark: SparkSession, data_dir: str, store: str | None
) -> DataFrame:
    """Load flags from `store` if given, otherwise from the platform's table."""
    return (
        open_flag_store(spark, store).read()
        if store
        else load_table(spark, data_dir, "fraud_flags")
    )


def load_current_overrides(
    spark: SparkSession, data_dir: str, log: str | None
) -> DataFrame:
    """Load overrides from `log` if given, otherwise from the platform's table."""
    if log:
        return open_override_log(spark, log).read()
    return load_table(spark, data_dir, "reviewer_overrides")


def flag_saves(
    spark: SparkSession,
    data_dir: str,
    store: str,
    *,
    model_dir: str | None = None,
    profiles_dir: str | None = None,
    configured_rules: bool = False,
) -> JobResult:
    """Assess each claim's latest save and upsert the results into the flag store at `store`.

    Without a model, only the rules run and existing scores are preserved. A new store is seeded
    with the platform's flags. The upsert is a single commit and is idempotent.
    `configured_rules` uses `rule_configs` from `data_dir` instead of the built-in rules.
    """
    assessor = Assessor.load(spark, data_dir, model_dir, profiles_dir, configured_rules)
    flag_store = open_flag_store(
        spark, store, earlier=load_table(spark, data_dir, "fraud_flags")
    )
    with scratch_scope(spark):
        flag_store.merge(
            assessor.assess_latest(load_table(spark, data_dir, "claim_saves"))
        )
    return JobResult(
        summarize_flags(flag_store.read(), configured_rules), {"store": store}
    )


def compact_flags(spark: SparkSession, store: str) -> JobResult:
    """Compact the flag store into one snapshot. Run only while no job is writing to it."""
    flag_store = open_flag_store(spark, store)
    flag_store.compact()
    return JobResult(
        summarize_flags(flag_store.read()),
        {"superseded_folders": len(flag_store.superseded())},
    )


def triage(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    store: str | None = None,
    log: str | None = None,
) -> JobResult:
    """Write each claim's status: decided, cleared as low risk, or its review queue position."""
    flags_df = load_current_flags(spark, data_dir, store)
    triaged_df = write_claims(
        triage_claims(flags_df, load_current_overrides(spark, data_dir, log)), output
    )
    return JobResult(
        triaged_df,
        {**dict(triaged_df.groupBy("status").count().collect()), "output": output},
    )


def queue(
    spark: SparkSession,
    store: str,
    output: str,
    *,
    risk_level: str | None = None,
    first: int = 0,
    skip: int = 0,
) -> JobResult:
    """Write the review queue, or one page of it, newest first with an explanation per claim."""
    page_df = build_review_queue(
        open_flag_store(spark, store).read(), risk_level, first, skip
    )
    explained_df = exports.explain_flags(page_df).select(
        "queue_position", "claim_id", "overall_risk_level", "explanation", "created_at"
    )
    return JobResult(write_claims(explained_df, output), {"output": output})


def record_decisions(
    spark: SparkSession, data_dir: str, log: str, *, store: str | None = None
) -> JobResult:
    """Append valid override requests to `log`/overrides and rejected ones to `log`/refused.

    A new log is seeded with the platform's overrides. Each request is processed once, even if it
    is resubmitted or the job is rerun. The result lists every request with its outcome.
    """
    flags_df = load_current_flags(spark, data_dir, store)
    override_log = open_override_log(spark, log)
    rejected_log = CommitLog(spark, f"{log}/refused", REJECTED_REQUEST_SCHEMA)
    if override_log.is_new():
        override_log.replace(load_table(spark, data_dir, "reviewer_overrides"))

    def read_processed_requests() -> DataFrame:
        recorded_df = override_log.read().dropna(subset="request_id")
        detail_columns = recorded_df.drop("request_id").columns
        recorded_df = recorded_df.withColumn("outcome", lit("recorded"))
        processed_df = recorded_df.unionByName(
            rejected_log.read(), allowMissingColumns=True
        )
        return processed_df.select("request_id", "outcome", *detail_columns)

    with scratch_scope(spark):
        requests_df = load_table(spark, data_dir, "reviewer_decisions").distinct()
        pending_df = requests_df.join(
            read_processed_requests(), "request_id", "left_anti"
        )
        validated_df = materialize(
            validate_override_requests(pending_df, flags_df), "requests"
        )
        last_override_id = override_log.read().agg(F.max("override_id")).first()[0] or 0
        override_log.append(build_override_records(validated_df, last_override_id))
        rejected_log.append(
            validated_df.filter("outcome != 'recorded'").drop("original_risk_level")
        )
    return JobResult(
        read_processed_requests(),
        {"overrides": override_log.path, "refused": rejected_log.path},
    )


def collect_false_alarms(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    store: str | None = None,
    log: str | None = None,
) -> JobResult:
    """Write false positives (approvals of claims flagged for review) and report their count."""
    overrides_df = load_current_overrides(spark, data_dir, log)
    false_positives_df = write_claims(
        find_false_positives(overrides_df, load_current_flags(spark, data_dir, store)),
        output,
    )
    return JobResult(
        false_positives_df,
        {"false_alarms": false_positives_df.count(), "output": output},
    )


def export_extensions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    store: str | None = None,
    base_url: str = exports.DEFAULT_EXTENSION_BASE,
) -> JobResult:
    """Write each claim's FHIR extensions as JSON Lines, omitting null fields."""
    saves_df = load_table(spark, data_dir, "claim_saves")
    flags_df = load_current_flags(spark, data_dir, store)
    extensions_df = exports.export_extensions(saves_df, flags_df, base_url)
    require_safe_overwrite(output, extensions_df)
    extensions_df.write.json(output, mode="overwrite", ignoreNullFields=True)
    return JobResult(spark.read.json(output, extensions_df.schema), {"output": output})
