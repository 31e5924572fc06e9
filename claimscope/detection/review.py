"""Review queues, reviewer decisions and reports built on the flag store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimscope.claims.profiles import Profiles
from claimscope.detection.events import Lookups, get_latest_saves, to_claim_events
from claimscope.detection.flags import REVIEW_RISK_LEVELS
from claimscope.detection.serving import add_serving_features
from claimscope.functions.numeric import safe_ratio
from claimscope.operators.duplicates import get_latest_rows
from claimscope.operators.joins import lookup
from claimscope.operators.ordering import add_ordered_window_columns, top_rows
from claimscope.schemas import FEATURES
from claimscope.sources.scratch import materialize

# Maps each valid reviewer decision to the resulting claim status.
DECISION_STATUSES = {
    "APPROVE": "approved",
    "REJECT": "rejected",
    "ESCALATE": "escalated",
}

# The claim attributes recorded in each save.
CLAIM_FIELDS = (
    "facility_id",
    "insuree_id",
    "benefit_code",
    "icd_id",
    "icd_1_id",
    "date_from",
    "date_claimed",
    "audit_date",
    "claimed",
    "approved",
)

# Pages that end beyond this row use a distributed sort instead of a top-k.
MAX_TOP_ROWS = 10_000


def lookup_flags(flags: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the flags whose `claim_id` appears in `claims`, without duplicating rows."""
    return flags.join(claims.select("claim_id").distinct(), "claim_id", "left_semi")


def build_review_queue(
    flags: DataFrame, risk_level: str | None = None, first: int = 0, skip: int = 0
) -> DataFrame:
    """Return a page of flags, ranked newest first by `queue_position`; `first=0` means no limit."""
    if first < 0 or skip < 0:
        raise ValueError(f"first and skip cannot be negative, got {first} and {skip}")
    if risk_level:
        flags = flags.filter(col("overall_risk_level") == risk_level)
    newest_first = [desc("created_at"), "claim_id"]
    if first and skip + first <= MAX_TOP_ROWS:
        queue = top_rows(flags, skip + first, newest_first, rank="queue_position")
    else:
        queue = add_ordered_window_columns(flags, newest_first, number="queue_position")
    position = col("queue_position").cast("bigint")
    on_page = position.between(skip + 1, skip + first) if first else position > skip
    return queue.filter(on_page).select(position, *flags.columns)


def validate_override_requests(requests: DataFrame, flags: DataFrame) -> DataFrame:
    """Add each override request's `outcome` and, if 'recorded', the risk level it overrides.

    A request is rejected as 'unknown_claim' if the claim has no flag, or else as 'invalid' if it
    has no `reviewer_id` or its decision is not in `DECISION_STATUSES`.
    """
    risk_levels = flags.selectExpr(
        "claim_id", "overall_risk_level AS original_risk_level"
    )
    is_valid = isnotnull("reviewer_id") & col("reviewer_decision").isin(
        *DECISION_STATUSES
    )
    outcome = (
        when(isnull("original_risk_level"), "unknown_claim")
        .when(is_valid, "recorded")
        .otherwise("invalid")
    )
    return (
        lookup(requests, risk_levels, ["claim_id"])
        .withColumn("outcome", outcome)
        .selectExpr(
            "request_id",
            "outcome",
            "claim_id",
            "if(outcome = 'recorded', original_risk_level, NULL) AS original_risk_level",
            "reviewer_decision",
            "reviewer_id",
            "coalesce(notes, '') AS notes",
            "submitted_at",
        )
    )


def build_override_records(
    validated_requests: DataFrame, last_override_id: int
) -> DataFrame:
    """Convert accepted requests to override rows with sequential ids after `last_override_id`."""
    accepted = add_ordered_window_columns(
        validated_requests.filter("outcome = 'recorded'"), ["request_id"]
    )
    return accepted.selectExpr(
        f"row_no + {last_override_id} AS override_id",
        "claim_id",
        "original_risk_level",
        "reviewer_decision",
        "reviewer_id",
        "notes",
        "submitted_at AS created_at",
        "request_id",
    )


def get_latest_decisions(overrides: DataFrame) -> DataFrame:
    """Return the latest decision for each claim, breaking ties by the highest `override_id`."""
    version_cols = ["created_at", "override_id"]
    decisions = overrides.select(
        "claim_id", "reviewer_decision", "original_risk_level", *version_cols
    )
    return get_latest_rows(decisions, ["claim_id"], version_cols).withColumnRenamed(
        "created_at", "decided_at"
    )


def triage_claims(flags: DataFrame, overrides: DataFrame) -> DataFrame:
    """Assign a `status` to each claim in `flags`, and a `queue_position` to those awaiting review.

    A reviewer decision overrides any risk level. Without one, low-risk claims are auto-cleared and
    the rest are queued: high risk first, then newest first. Claims are never rejected automatically.
    """
    risk_level = col("overall_risk_level")
    status_cases = (
        when(col("reviewer_decision") == d, status)
        for d, status in DECISION_STATUSES.items()
    )
    default_status = when(risk_level == "LOW", "auto_cleared").otherwise(
        "awaiting_review"
    )
    claims = flags.join(get_latest_decisions(overrides), "claim_id", "left").select(
        "claim_id",
        risk_level,
        "reviewer_decision",
        "decided_at",
        coalesce(*status_cases, default_status).alias("status"),
        "created_at",
    )
    claims = materialize(claims, "triage")
    is_pending = col("status") == "awaiting_review"
    priority_order = [risk_level != "HIGH", desc("created_at"), "claim_id"]
    queue = add_ordered_window_columns(
        claims.filter(is_pending), priority_order, number="queue_position"
    )
    return queue.unionByName(claims.filter(~is_pending), allowMissingColumns=True).drop(
        "created_at"
    )


def find_false_positives(overrides: DataFrame, flags: DataFrame) -> DataFrame:
    """Return every approval of a claim rated high or medium risk, joined to its current flag."""
    approvals = overrides.filter(
        (col("reviewer_decision") == "APPROVE")
        & col("original_risk_level").isin(*REVIEW_RISK_LEVELS)
    )
    return lookup(
        approvals.select("override_id", "claim_id", "original_risk_level"),
        flags.select("claim_id", "anomaly_score", "is_rule_flagged"),
        ["claim_id"],
        "inner",
    )


def get_decided_claims(
    overrides: DataFrame, saves: DataFrame, snapshots: DataFrame | None = None
) -> DataFrame:
    """Return the currently approved or rejected claims, with their `CLAIM_FIELDS` if available.

    `known_from` gives the source of those fields, in order of preference: 'decision' (the claim at
    decision time, joined from `snapshots` on `override_id`), 'latest_save', or 'nothing'.
    """
    decisions = get_latest_decisions(overrides).filter(
        "reviewer_decision IN ('APPROVE', 'REJECT')"
    )
    claim_struct = struct(*CLAIM_FIELDS)
    # Few claims are ever reviewed, so filter the saves to those claims before sorting.
    reviewed_ids = materialize(overrides.select("claim_id").distinct(), "reviewed-ids")
    reviewed_saves = lookup(saves, reviewed_ids, ["claim_id"], "left_semi")
    latest_saves = get_latest_saves(reviewed_saves).select(
        "claim_id", claim_struct.alias("saved")
    )
    decisions = decisions.join(latest_saves, "claim_id", "left")
    if snapshots is None:
        decisions = decisions.withColumn("seen", lit(None))
    else:
        snapshot_fields = snapshots.select("override_id", claim_struct.alias("seen"))
        decisions = decisions.join(snapshot_fields, "override_id", "left")
    return decisions.withColumn("claim", coalesce("seen", "saved")).selectExpr(
        "claim_id",
        "reviewer_decision",
        "original_risk_level",
        "nvl2(seen, 'decision', nvl2(saved, 'latest_save', 'nothing')) AS known_from",
        "claim.*",
    )


def reviewed_claims(
    decided_claims: DataFrame, lookups: Lookups, profiles: Profiles
) -> DataFrame:
    """Build labeled training examples from the `get_decided_claims` rows that have claim fields.

    `is_fraud` marks rejected claims, and `was_alarm` those originally rated high or medium risk.
    """
    events = to_claim_events(
        decided_claims.filter("known_from != 'nothing'"), lookups, profiles.pseudonyms
    )
    return add_serving_features(events, profiles).select(
        "claim_id",
        "reviewer_decision",
        (col("reviewer_decision") == "REJECT").alias("is_fraud"),
        col("original_risk_level").isin(*REVIEW_RISK_LEVELS).alias("was_alarm"),
        *FEATURES,
    )


def compute_rule_override_rates(flags: DataFrame, overrides: DataFrame) -> DataFrame:
    """Aggregate review outcomes per fired rule. A high approval rate means many false positives."""
    rule_hits = flags.filter("size(rule_flag_reasons) > 0").selectExpr(
        "claim_id", "array_compact(array_distinct(rule_flag_reasons.name)) AS names"
    )
    decision = col("reviewer_decision")
    return (
        rule_hits.join(get_latest_decisions(overrides), "claim_id", "left")
        .withColumn("rule_name", explode("names"))
        .groupBy("rule_name")
        .agg(
            count("*").alias("flagged_count"),
            count(decision).alias("reviewed_count"),
            *(
                count_if(decision == d).alias(f"{status}_count")
                for d, status in DECISION_STATUSES.items()
            ),
        )
        .withColumn("approval_rate", safe_ratio("approved_count", "reviewed_count"))
    )


def build_facility_scorecard(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate claim counts by risk level and the claimed amount in review for each facility.

    `claims` has one row per claim, with `facility_id`, `claimed` and `overall_risk_level`.
    """
    risk_level = col("overall_risk_level")
    amount_in_review = F.sum(when(risk_level.isin(*REVIEW_RISK_LEVELS), col("claimed")))
    totals = (
        claims.dropna(subset="facility_id")
        .groupBy("facility_id")
        .agg(
            count("*").alias("claim_count"),
            *(
                count_if(risk_level == level).alias(f"{level.lower()}_count")
                for level in (*REVIEW_RISK_LEVELS, "LOW")
            ),
            coalesce(amount_in_review, lit(0))
            .cast("decimal(28,2)")
            .alias("claimed_in_review"),
        )
        .withColumn("auto_clear_rate", safe_ratio("low_count", "claim_count"))
    )
    scorecard = totals.join(facilities, "facility_id", "left")
    return scorecard.select("facility_id", "facility_name", *totals.columns[1:])
