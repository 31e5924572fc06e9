"""Tests for rules, risk levels, the flag store and review decisions. All claims are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from odd_tables import make_override_request, save, make_stored_flag
from pyspark.sql.functions import col, expr, lit
from support import assert_same_rows, column, records, parse_utc_timestamp

from claimscope.claims.profiles import Profiles
from claimscope.detection import exports, review, rules
from claimscope.detection.events import Lookups
from claimscope.detection.flags import (
    Assessor,
    compute_risk_level,
    open_flag_store,
    summarize_flags,
    migrate_flags,
    upsert_flags,
)
from claimscope.ml.forest import NODE_SCHEMA, Forest
from claimscope.ml.model import AnomalyModel
from claimscope.ml.scaler import Scaler
from claimscope.schemas import PROFILE_SCHEMAS

LATE = "Claim lag exceeds 90 days"
INFLATED = "Invoice inflation above 3x"
VAGUE = "Vague ICD code used"
AFTER_AUDIT = "Claim filed after audit date"
COSTLY = "High-value claim with vague diagnosis"
EVENT_SCHEMA = """id int, claimed_amount double, approved_amount double, icd_code string,
    date_from date, date_claimed date, audit_date date"""
DEFAULT_EVENT = {
    "claimed_amount": 5000,
    "approved_amount": 5000,
    "icd_code": "J06.9",
    "date_from": date(2025, 1, 1),
    "date_claimed": date(2025, 1, 3),
}
RULE_CASES = [
    ({}, []),
    ({"date_claimed": date(2025, 4, 1)}, []),
    ({"date_claimed": date(2025, 4, 2)}, [LATE]),
    ({"date_claimed": date(2025, 4, 2), "date_from": None, "icd_code": None}, []),
    ({"claimed_amount": 9000, "approved_amount": 3000}, []),
    ({"claimed_amount": 25_000, "approved_amount": 3000}, [INFLATED]),
    ({"approved_amount": 0}, []),
    ({"audit_date": date(2025, 1, 3)}, []),
    ({"audit_date": date(2025, 1, 2)}, [AFTER_AUDIT]),
    ({"icd_code": "z51.9"}, []),
    ({"icd_code": "Z51.9", "claimed_amount": 20_000, "approved_amount": 0}, [VAGUE]),
    ({"icd_code": "Z53.9", "claimed_amount": 20_001, "approved_amount": 0}, [VAGUE]),
    (
        {
            "icd_code": "Z51.9",
            "claimed_amount": 30_000,
            "date_claimed": date(2025, 6, 1),
        },
        [LATE, INFLATED, VAGUE, COSTLY],
    ),
]


@pytest.fixture(scope="module")
def events(table):
    return table(
        EVENT_SCHEMA,
        [
            DEFAULT_EVENT | fields | {"id": i}
            for i, (fields, _) in enumerate(RULE_CASES)
        ],
    )


@pytest.fixture(scope="module")
def lookups(table):
    return Lookups(
        table("icd_codes", [(1, "Z51.9", None)]),
        table("facilities", []),
        table("insurees", []),
    )


def make_single_split_model(table, feature: str) -> AnomalyModel:
    """Build a model that flags exactly the rows where `feature` is greater than 2."""
    nodes = [
        (1, 1, 0, 256, feature, 2.0),
        (1, 2, 1, 255, None, None),
        (1, 3, 1, 1, None, None),
    ]
    return AnomalyModel(
        Scaler.identity([feature]),
        Forest.of(table(NODE_SCHEMA, nodes), [feature]),
        -0.6,
        0.1,
    )


def test_builtin_rule_boundary_values(events):
    rows = records(rules.apply_rules(events), "id")
    assert [row["rule_names"] for row in rows] == [
        expected for _, expected in RULE_CASES
    ]
    assert [row["is_rule_flagged"] for row in rows] == [
        bool(expected) for _, expected in RULE_CASES
    ]
    assert all(reason["description"] for reason in rows[-1]["rule_flag_reasons"])


def test_applies_configured_rules_and_skips_invalid_rule(events, caplog):
    custom_rules = [
        rules.build_rule("large", "claimed_amount", "greater_than", 25_000),
        rules.build_rule("broken", "ward_days", "greater_than", 1),
        rules.build_rule("listed", "icd_code", "in_list", ["Z51.9"]),
    ]
    assert column(rules.apply_rules(events, custom_rules), "rule_names", "id")[-1] == [
        "large",
        "listed",
    ]
    assert "skipping rule 'broken'" in caplog.text
    assert not any(column(rules.apply_rules(events, []), "is_rule_flagged"))


def test_rule_does_not_fire_on_rows_with_evaluation_errors(spark):
    ratio = lit(8) / col("id")
    custom_rules = [
        rules.Rule("ratio", "", expr("8 / id > 3")),
        rules.Rule("band", "", (ratio > 1) & (ratio < 5)),
        rules.Rule("cast", "", expr("int(if(id = 1, 'x', '1')) = 1")),
    ]
    assert column(
        rules.apply_rules(spark.range(3), custom_rules), "rule_names", "id"
    ) == [
        ["cast"],
        ["ratio"],
        ["ratio", "band", "cast"],
    ]


def test_risk_levels(table):
    cases = [
        (True, True, -0.5, "HIGH"),
        (True, False, None, "MEDIUM"),
        (False, True, -0.01, "MEDIUM"),
        (False, False, -0.11, "MEDIUM"),
        (False, False, -0.1, "LOW"),
        (False, False, None, "LOW"),
    ]
    df = table(
        "by_rules boolean, by_model boolean, score double, expected string", cases
    )
    assert (
        df.filter(
            compute_risk_level("by_rules", "by_model", "score") == col("expected")
        ).count()
        == 6
    )


def test_upsert_applies_latest_save_per_claim(table, lookups):
    existing_flags = [
        make_stored_flag(claim_id, "Old rule", is_ml_anomaly=True)
        for claim_id in (1, 2)
    ]
    saves = [
        save(1, 1, "2025-07-01"),
        save(2, 2, "2025-05-01"),
        save(4, 2, "2025-08-01", icd_id=1),
        save(3, 2, "2025-08-01"),
        save(6, 3, "2025-08-01", icd_id=1),
        save(5, 3, "2025-09-01"),
    ]
    updates_df = Assessor(lookups).assess(table("claim_saves", saves))
    flags_df = summarize_flags(
        upsert_flags(migrate_flags(table("fraud_flags", existing_flags)), updates_df)
    )
    assert [list(row.values()) for row in records(flags_df, "claim_id")] == [
        [
            1,
            None,
            True,
            ["Old rule"],
            0.125,
            True,
            "MEDIUM",
            parse_utc_timestamp("2025-06-01"),
            parse_utc_timestamp("2025-07-01"),
        ],
        [
            2,
            4,
            True,
            [VAGUE],
            0.125,
            True,
            "HIGH",
            parse_utc_timestamp("2025-06-01"),
            parse_utc_timestamp("2025-08-01"),
        ],
        [
            3,
            5,
            False,
            [],
            None,
            False,
            "LOW",
            parse_utc_timestamp("2025-08-01"),
            parse_utc_timestamp("2025-09-01"),
        ],
    ]


def test_flag_store_state_is_independent_of_rule_and_model_update_order(
    spark, table, lookups, tmp_path
):
    rng = random.Random(9)
    profiles = Profiles(*(table(schema, []) for schema in PROFILE_SCHEMAS.values()))
    model_assessor = Assessor(
        lookups, make_single_split_model(table, "invoice_inflation_ratio"), profiles
    )
    saves = [
        save(
            save_id,
            rng.randrange(12),
            f"2025-0{rng.randint(6, 8)}-01",
            icd_id=rng.choice([1, None]),
            approved=Decimal(rng.choice([2000, 5000])),
        )
        for save_id in range(60)
    ]
    batches = [
        assessor.assess_latest(table("claim_saves", rng.sample(saves, 25)))
        for assessor in [Assessor(lookups), model_assessor] * 2
    ]
    initial_flags_df = table(
        "fraud_flags", [make_stored_flag(claim_id) for claim_id in range(6)]
    )

    merge_store = open_flag_store(spark, str(tmp_path / "merged"), initial_flags_df)
    append_store = open_flag_store(spark, str(tmp_path / "appended"), initial_flags_df)
    for batch_df in batches:
        merge_store.merge(batch_df)
    for batch_df in [*reversed(batches), batches[1]]:
        append_store.append(batch_df)
    assert_same_rows(
        summarize_flags(append_store.read()).toArrow(),
        summarize_flags(merge_store.read()).toArrow(),
    )
    assert set(column(merge_store.read(), "overall_risk_level")) == {
        "LOW",
        "MEDIUM",
        "HIGH",
    }


def test_assessor_rejects_model_with_unsupported_features(table, lookups):
    profiles = Profiles(*(table(schema, []) for schema in PROFILE_SCHEMAS.values()))
    with pytest.raises(
        ValueError, match="cannot supply the model's features: claims_90d"
    ):
        Assessor(lookups, make_single_split_model(table, "claims_90d"), profiles)


@pytest.mark.parametrize("top_rows", [review.MAX_TOP_ROWS, 0])
def test_review_queue_pagination(table, monkeypatch, top_rows):
    monkeypatch.setattr(review, "MAX_TOP_ROWS", top_rows)
    latest_flag = make_stored_flag(
        9, "Rule", created_at=parse_utc_timestamp("2025-06-30")
    )
    flags_df = table(
        "fraud_flags",
        [
            make_stored_flag(2),
            make_stored_flag(1),
            make_stored_flag(3, "Rule"),
            latest_flag,
        ],
    )

    def get_page(**kwargs):
        return dict(
            review.build_review_queue(flags_df, **kwargs)
            .select("queue_position", "claim_id")
            .collect()
        )

    assert get_page(skip=1, first=2) == {2: 1, 3: 2}
    assert get_page(risk_level="MEDIUM") == {1: 9, 2: 3}
    assert get_page(skip=4, first=2) == {}


def test_override_requests_are_rejected_with_first_validation_failure(table):
    requests = [
        make_override_request(1, 1),
        make_override_request(2, 7, "approve"),
        make_override_request(3, None),
        make_override_request(4, 1, "approve"),
        make_override_request(5, 1),
    ]
    validated_df = review.validate_override_requests(
        table("reviewer_decisions", requests),
        table("fraud_flags", [make_stored_flag(1)]),
    )
    outcomes = column(validated_df, "outcome", "request_id")
    assert outcomes == [
        "recorded",
        "unknown_claim",
        "unknown_claim",
        "invalid",
        "recorded",
    ]
    assert dict(
        review.build_override_records(validated_df, 40)
        .select("request_id", "override_id")
        .collect()
    ) == {1: 41, 5: 42}


def test_explanations_and_extensions(table):
    scores = [0.05, -0.0001, -0.0, 0.0625, None]
    flags = [
        make_stored_flag(claim_id, anomaly_score=score)
        for claim_id, score in enumerate(scores)
    ]
    flags = table(
        "fraud_flags",
        [*flags, make_stored_flag(5, "A", None, "A", anomaly_score=0.03125)],
    )
    score_explanations = [
        f"Anomaly score: {text}" for text in ("0.050", "-0.000", "0.000", "0.063")
    ]
    assert column(exports.explain_flags(flags), "explanation", "claim_id") == [
        *score_explanations,
        None,
        "A; A",
    ]

    extensions_df = exports.export_extensions(
        table("claim_id bigint", [(5,), (6,), (6,)]), flags, "urn:"
    )
    *_, flagged, unflagged = column(extensions_df, "extensions", "claim_id")
    assert [tuple(entry.values()) for entry in flagged] == [
        ("urn:fraud-score", 0.0312, None),
        ("urn:fraud-risk-level", None, "MEDIUM"),
        ("urn:fraud-rules-fired", None, "A; A"),
    ]
    assert unflagged == []
