"""The second detection layer: scoring new claims with a saved model and historical profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from claimscope.claims.features import (
    LAG,
    MEMBER,
    RATIO,
    RATIO_CAP,
    add_icd_is_vague,
    benchmark_ratio,
)
from claimscope.claims.profiles import Profiles
from claimscope.ml.model import AnomalyModel
from claimscope.operators.joins import fits_broadcast, lookup
from claimscope.schemas import FEATURES, SIGNAL_FEATURES
from claimscope.sources.scratch import materialize

# Default feature values for providers and members with no history.
DEFAULT_HISTORY_FEATURES = {
    "provider_avg_inflation": 1.0,
    "provider_claim_count": 1,
    "member_claim_count": 1,
}


def _event_inflation_ratio() -> Column:
    """Return claimed / approved, capped. The divisor falls back to claimed if nothing is approved."""
    divisor = "coalesce(nullif(approved_amount, 0), nullif(claimed_amount, 0), 1d)"
    return expr(
        f"if({divisor} < 0, 1d, least(claimed_amount / {divisor}, {RATIO_CAP}d))"
    )


def add_event_features(events: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the six features that do not depend on provider or member history."""
    with_benchmarks = lookup(
        events, benchmarks.select("benefit_code", "median_invoice"), ["benefit_code"]
    )
    features = {
        RATIO: _event_inflation_ratio(),
        LAG: expr("double(greatest(datediff(date_claimed, date_from), 0))"),
        "amount_vs_benchmark": benchmark_ratio("claimed_amount", "median_invoice", 1.0),
        # Both signals are derived when paid claims are cleaned, so new claims do not have them yet.
        **dict.fromkeys(SIGNAL_FEATURES, lit(0)),
    }
    return add_icd_is_vague(with_benchmarks.withColumns(features)).drop(
        "median_invoice"
    )


def add_serving_features(events: DataFrame, profiles: Profiles) -> DataFrame:
    """Add all nine features to claim events. Feature values are never null or infinite."""
    providers = profiles.providers
    members = profiles.members.select(MEMBER, "member_claim_count")
    if not (events.isStreaming or fits_broadcast(members)):
        # The lookup reads the events twice, so materialize to avoid recomputing large upstream joins.
        events = materialize(events, "events")
    with_history = lookup(
        lookup(events, members, [MEMBER]), providers, ["provider_name"]
    )
    return add_event_features(
        with_history.fillna(DEFAULT_HISTORY_FEATURES), profiles.benefits
    )


def require_servable(model: AnomalyModel) -> AnomalyModel:
    """Return the model, or raise `ValueError` if it needs features unavailable at serving time."""
    if unsupported := [name for name in model.features if name not in FEATURES]:
        raise ValueError(
            f"claim events cannot supply the model's features: {', '.join(unsupported)}"
        )
    return model


def score_claims(
    events: DataFrame, model: AnomalyModel, profiles: Profiles
) -> DataFrame:
    """Add features and model scores. Each event is scored independently."""
    return require_servable(model).transform(add_serving_features(events, profiles))
