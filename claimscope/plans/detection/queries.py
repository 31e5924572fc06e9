"""Rule evaluation, anomaly scoring and backtesting for saved claims."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.claims.cleaning import clean_columns
from claimscope.claims.profiles import Profiles
from claimscope.detection import backtest, rules, serving
from claimscope.detection.events import (
    EVENT_COLUMNS,
    Lookups,
    deduplicate_saves,
    to_claim_events,
)
from claimscope.jobs.audit import audit
from claimscope.jobs.flagging import flag_saves
from claimscope.ml import contamination
from claimscope.plans import inputs
from claimscope.schemas import DATE_FIELDS, FEATURES, LABEL
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import load_table, table_path


def _load_events(
    spark: SparkSession, data_dir: str, codes_only: bool = False
) -> DataFrame:
    saves = deduplicate_saves(load_table(spark, data_dir, "claim_saves"))
    return to_claim_events(saves, Lookups.load(spark, data_dir, codes_only))


def _load_settled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flags = load_table(spark, data_dir, "fraud_flags")
    predictions = flags.select(
        "claim_id", "is_rule_flagged", "is_ml_anomaly", "anomaly_score"
    )
    return backtest.label_settled_flags(
        predictions, load_table(spark, data_dir, "claim_saves")
    )


def audit_claims_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paid claim's fired rules, anomaly score and risk level from the raw export."""
    return audit(
        spark, table_path(data_dir, "raw_claims"), scratch_path(spark, "audit")
    ).table


def map_claim_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each save to a claim event, resolving its diagnoses, provider and member pseudonym."""
    return _load_events(spark, data_dir).select(*EVENT_COLUMNS)


def apply_claim_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the built-in rules that fire on each save."""
    evaluated_df = rules.apply_rules(_load_events(spark, data_dir, codes_only=True))
    return evaluated_df.select("save_id", "claim_id", "rule_names", "is_rule_flagged")


def apply_configured_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match of the administrator-configured rules. Invalid rules never fire."""
    benchmarks = inputs.invoice_benchmarks(spark, data_dir)
    events = serving.add_event_features(
        _load_events(spark, data_dir, codes_only=True), benchmarks
    )
    return rules.apply_rule_table(events, load_table(spark, data_dir, "rule_configs"))


def rule_decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of the saves at which a claim's fired rules changed."""
    return rules.build_decision_history(
        rules.apply_rules(_load_events(spark, data_dir, codes_only=True))
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine model features for each save from persisted profiles of the paid claims."""
    profiles = Profiles.load(
        spark, inputs.save_history_profiles(inputs.claim_history(spark, data_dir))
    )
    return serving.add_serving_features(_load_events(spark, data_dir), profiles).select(
        "save_id", "claim_id", *FEATURES
    )


def upsert_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to each claim's latest save and return the updated flag store."""
    return flag_saves(spark, data_dir, scratch_path(spark, "flags")).table


def score_claim_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules and model to each claim's latest save and return the updated flag store."""
    _, model_dir, profiles_dir = inputs.build_scoring_artifacts(spark, data_dir)
    store_path = scratch_path(spark, "flags")
    return flag_saves(
        spark, data_dir, store_path, model_dir=model_dir, profiles_dir=profiles_dir
    ).table


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule on the paid claims, reporting how often it fires and its precision."""
    required_columns = [
        "invoice_amount",
        "settled_amount",
        *DATE_FIELDS,
        "icd_code",
        "is_suspicious",
    ]
    return backtest.backtest_rules(
        clean_columns(inputs.raw_export(spark, data_dir), required_columns)
    )


def stored_flag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate stored rule and model flags, alone and combined, against short settlements."""
    return backtest.compute_detector_metrics(_load_settled_flags(spark, data_dir))


def contamination_thresholds(
    spark: SparkSession,
    data_dir: str,
    per_milles: tuple[int, ...] = (10, 50, 80, 104, 500),
) -> DataFrame:
    """Compute the score threshold and review workload for each contamination setting."""
    return contamination.contamination_thresholds(
        load_table(spark, data_dir, "fraud_flags"), per_milles
    )
