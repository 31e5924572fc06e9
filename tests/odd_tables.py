"""Row factories with overridable defaults, and a test dataset extended with edge-case rows.

All names, numbers and malformed text here are synthetic test data.
"""

import math
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from support import parse_utc_timestamp

from claimscope.schemas import EXPORT_FIELDS, TABLE_SCHEMAS
from claimscope.sources.tables import table_path

EXPORT_HEADER = ",".join(name.upper().replace("_", " ") for name in EXPORT_FIELDS)


def make_export_row(row_id: int, **overrides) -> dict:
    """Build an export row that defaults to a promptly filed, fully settled claim."""
    return {
        "row_id": row_id,
        "policy_code": "P1",
        "plan_name": "Granite",
        "membership_no": "M001",
        "patient_name": "Invented Patient",
        "principal_member": "Invented Principal",
        "provider_name": "Hill Clinic",
        "invoice_number": "007",
        "claim_no": "C1",
        "benefit_code": "OUTP",
        "icd_code": "J06.9",
        "status": "PAID",
        "service_date": "01-03-2025",
        "claim_date": "03-03-2025",
        "claim_audit_date": "05-03-2025",
        **dict.fromkeys(["prod_currency", "inv_currency"], "KES"),
        **dict.fromkeys(
            ["invoice_amount", "settled_amount", "inv_amount", "payable_amount"], "1000"
        ),
    } | overrides


def save(save_id: int, claim_id: int, saved_at: str, **overrides) -> dict:
    """Build a `claim_saves` row that triggers no rules by default."""
    return {
        "save_id": save_id,
        "claim_id": claim_id,
        "saved_at": parse_utc_timestamp(saved_at),
        "received_at": parse_utc_timestamp(saved_at),
        "date_from": date(2025, 3, 1),
        "date_claimed": date(2025, 3, 3),
        "claimed": Decimal(5000),
        "approved": Decimal(5000),
    } | overrides


def make_stored_flag(claim_id: int, *rule_names: str | None, **overrides) -> dict:
    """Build a `fraud_flags` row for the given triggered rules, last updated on 1 July 2025."""
    return {
        "claim_id": claim_id,
        "is_rule_flagged": bool(rule_names),
        "rule_flag_reasons": [
            {"name": name, "description": "why"} for name in rule_names
        ],
        "anomaly_score": 0.125,
        "is_ml_anomaly": False,
        "overall_risk_level": "MEDIUM" if rule_names else "LOW",
        "created_at": parse_utc_timestamp("2025-06-01"),
        "updated_at": parse_utc_timestamp("2025-07-01"),
    } | overrides


def make_override_request(
    request_id: int, claim_id: int | None, decision: str | None = "APPROVE", **overrides
) -> dict:
    """Build an override request row for `reviewer_decisions`."""
    return {
        "request_id": request_id,
        "claim_id": claim_id,
        "reviewer_decision": decision,
        "reviewer_id": 1,
        "submitted_at": parse_utc_timestamp("2025-08-01"),
    } | overrides


EXPORT_ROW_OVERRIDES = [
    {},
    {
        "patient_name": "Spelled Otherwise",
        "invoice_amount": "KES 1,000.00",
        "claim_date": "3/3/2025 0:00",
    },
    {"doctor": "Only Difference"},
    {"notes": "N/A"},
    {"notes": " "},
    {"notes": 'a "quoted", back\\slashed\r\nnote\r' * 500},
    {"service_date": "29-02-2023"},
    {"service_date": "03-03-2025"},
    {"service_date": "02-03-2025 23:00", "claim_date": "\u200303-03-2025 1:00:59\n"},
    {"service_date": "01-01-1500", "claim_audit_date": "45870.00015625"},
    {"claim_date": "31-12-9999", "claim_audit_date": "2958465.5"},
    {"claim_date": "28-09-2025 2:30", "service_date": "01-03/2025"},
    {"claim_date": "01-01-0000", "service_date": None, "claim_audit_date": "0"},
    {"invoice_amount": "0", "benefit_code": "FREE"},
    {"invoice_amount": "-0", "benefit_code": "FREE"},
    {"invoice_amount": "-5", "benefit_code": "FREE"},
    {"invoice_amount": "5.", "benefit_code": "FREE", "settled_amount": "0"},
    {"invoice_amount": "1e999", "benefit_code": "UNPRICED"},
    {
        "invoice_amount": "\u0661\u0662",
        "settled_amount": "K,ES.5",
        "inv_amount": "Infinity",
    },
    {"settled_amount": "800"},
    {"settled_amount": "-0.25"},
    {
        "provider_name": "NA",
        "membership_no": "",
        "claim_no": "null",
        "icd_code": "None",
    },
    {"provider_name": "Cliniqu\xe9 \U0001f3e5", "icd_code": "z51.9"},
    {"provider_name": "Clinique\u0301 \U0001f3e5", "icd_code": "Z51.9 "},
    {"prod_currency": "kes"},
    {"inv_currency": None, "status": None, "service_date": "soon"},
    {"benefit_code": "#N/A"},
]

EXPORT_FILES = {
    "short.csv": [
        "\ufeff" + EXPORT_HEADER.title(),
        "",
        "P1",
        '"P""1","a,\r\nb", NA,"NA",\\',
        "," * 29,
    ],
    "broken.csv": [
        EXPORT_HEADER,
        "," * 30,
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        "line\nbreak",
    ],
    "twice.csv": [EXPORT_HEADER.replace("DOCTOR", "NOTES"), "P1"],
    "extra.csv": [EXPORT_HEADER + ",EXTRA", '"open'],
    "unclosed.csv": ['"' + EXPORT_HEADER, "P1"],
    "empty.csv": [EXPORT_HEADER],
}


def _build_edge_case_rows() -> dict[str, list[dict]]:
    lines = [(name, text) for name, texts in EXPORT_FILES.items() for text in texts]
    override = {
        "claim_id": -1,
        "original_risk_level": "HIGH",
        "reviewer_id": 1,
        "notes": "",
    }
    rule = {
        "rule_name": "odd",
        "field_name": "claimed_amount",
        "rule_operator": "greater_than",
    }
    return {
        "raw_claims": [
            *(
                make_export_row(i - 100, **overrides)
                for i, overrides in enumerate(EXPORT_ROW_OVERRIDES)
            ),
            {"row_id": -1},
        ],
        "export_lines": [
            {"line_id": i - 100, "file_name": name, "line_text": text}
            for i, (name, text) in enumerate(lines)
        ],
        "affiliate_claims": [
            {"row_id": -1},
            {
                "row_id": -2,
                "invoice_amount": math.inf,
                "settled_amount": 1.0,
                "amount_adjustment": math.nan,
            },
            {
                "row_id": -3,
                "claim_date": "2025-1-5",
                "service_date": "2025-01-01",
                "provider_name": "Solo",
            },
            {
                "row_id": -4,
                "claim_date": "2025-02-30",
                "service_date": " 2025-01-01",
                "benefit_code": "",
            },
            {
                "row_id": -5,
                "invoice_amount": 7.0,
                "settled_amount": math.nan,
                "benefit_code": "",
            },
        ],
        "claim_saves": [
            save(-1, -1, "2025-07-01", icd_id=-1),
            save(
                -3,
                -2,
                "2025-07-02",
                icd_id=-1,
                icd_1_id=-2,
                claimed=Decimal("20000.01"),
            ),
            save(-2, -2, "2025-07-02", insuree_id=-1, facility_id=-77),
            save(-2, -2, "2025-07-02", insuree_id=-1, facility_id=-77),
            save(
                -4,
                -20,
                "2025-08-01",
                claimed=Decimal(-40),
                approved=Decimal(-10),
                benefit_code="FREE",
            ),
            save(
                -5,
                -20,
                "2025-07-05",
                received_at=parse_utc_timestamp("2025-12-30"),
                claimed=None,
                approved=None,
            ),
            *(
                save(claim_id - 10, claim_id, "2025-05-01")
                for claim_id in range(-8, -2)
            ),
        ],
        "fraud_flags": [
            make_stored_flag(-1, "Twice", None, "Twice", overall_risk_level="low"),
            make_stored_flag(-2, None, anomaly_score=-0.25),
            make_stored_flag(-3, anomaly_score=math.nan),
            make_stored_flag(-4, anomaly_score=-math.inf),
            make_stored_flag(-5, anomaly_score=-0.0001),
            make_stored_flag(-6, anomaly_score=-0.0),
            make_stored_flag(-7, anomaly_score=0.0625),
            make_stored_flag(-8, "", anomaly_score=0.03125),
        ],
        "reviewer_decisions": [
            make_override_request(-1, -1),
            make_override_request(-1, -1),
            make_override_request(-2, None, None),
            make_override_request(-3, -1, "APPROVE "),
            make_override_request(-4, -1, reviewer_id=None),
        ],
        "reviewer_overrides": [
            override
            | {
                "override_id": override_id,
                "reviewer_decision": decision,
                "created_at": parse_utc_timestamp("2025-06-02"),
            }
            for override_id, decision in [(-2, "APPROVE"), (-1, "reject")]
        ],
        "insurees": [{"insuree_id": -1, "membership_no": "N/A"}],
        "icd_codes": [
            {"icd_id": -1, "icd_code": "Z51.9", "description": "UNSPECIFIED"},
            {"icd_id": -2, "icd_code": "", "description": "un\u017fpecified"},
        ],
        "rule_configs": [
            rule | {"rule_id": -1, "threshold": math.nan},
            rule | {"rule_id": -2, "threshold": -math.inf},
            rule
            | {
                "rule_id": -3,
                "rule_operator": "in_list",
                "threshold_list": ["", "5000.0"],
            },
            rule | {"rule_id": -4, "field_name": "icd_code_1", "threshold": -1.0},
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: str) -> None:
    """Copy tables from `source_dir` to `output_dir`, appending edge-case rows with negative IDs."""
    edge_case_rows = _build_edge_case_rows()
    for name in TABLE_SCHEMAS:
        source_table = pq.read_table(table_path(source_dir, name))
        edge_cases = pa.Table.from_pylist(
            edge_case_rows.get(name, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), table_path(output_dir, name)
        )
