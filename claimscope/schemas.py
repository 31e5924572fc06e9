"""Column lists and declared schemas of the tables the library reads and writes."""

# The 30 string columns of a paid-claims export, in their usual order.
EXPORT_FIELDS = (
    "policy_code",
    "plan_name",
    "membership_no",
    "patient_name",
    "principal_member",
    "payee",
    "claim_date",
    "claim_type",
    "payment_from",
    "provider_name",
    "service",
    "doctor",
    "diagnosis_code",
    "diagnosis",
    "invoice_number",
    "claim_no",
    "prod_currency",
    "invoice_amount",
    "settled_amount",
    "inv_currency",
    "inv_amount",
    "payable_amount",
    "notes",
    "group_name",
    "benefit_code",
    "claim_sub_type",
    "icd_code",
    "claim_audit_date",
    "service_date",
    "status",
)
DATE_FIELDS = ("claim_date", "service_date", "claim_audit_date")
SERIAL_DATE_FIELDS = ("claim_audit_date",)
MONEY_FIELDS = ("invoice_amount", "settled_amount", "inv_amount", "payable_amount")

CLEANED_TYPES = {
    "row_id": "bigint",
    "plan_name": "string",
    "payee": "string",
    "claim_type": "string",
    "payment_from": "string",
    "provider_name": "string",
    "service": "string",
    "diagnosis_code": "string",
    "diagnosis": "string",
    "prod_currency": "string",
    "inv_currency": "string",
    "notes": "string",
    "group_name": "string",
    "benefit_code": "string",
    "claim_sub_type": "string",
    "icd_code": "string",
    "status": "string",
    "hash_membership_no": "string",
    "hash_invoice_no": "string",
    "hash_claim_no": "string",
    "hash_policy_code": "string",
    "claim_date": "timestamp",
    "claim_audit_date": "timestamp",
    "service_date": "timestamp",
    "invoice_amount": "double",
    "settled_amount": "double",
    "inv_amount": "double",
    "payable_amount": "double",
    "amount_adjustment": "double",
    "service_date_invalid": "int",
    "had_pre_audit_adjustment": "int",
    "is_suspicious": "int",
    "icd_code_missing": "int",
}

# The model's nine features, in training order.
FEATURE_TYPES = {
    "invoice_inflation_ratio": "double",
    "claim_lag_days": "double",
    "icd_is_vague": "int",
    "provider_avg_inflation": "double",
    "provider_claim_count": "bigint",
    "member_claim_count": "bigint",
    "amount_vs_benchmark": "double",
    "had_pre_audit_adjustment": "int",
    "icd_code_missing": "int",
}
FEATURES = tuple(FEATURE_TYPES)
CORE_FEATURES = FEATURES[:7]
SIGNAL_FEATURES = FEATURES[7:]
LABEL = "proxy_fraud_label"
FEATURE_TABLE_TYPES = {"row_id": "bigint", **FEATURE_TYPES, LABEL: "int"}


def to_ddl(types: dict[str, str]) -> str:
    """Convert a mapping of column names to SQL types into a DDL schema string."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


TABLE_SCHEMAS = {
    "raw_claims": to_ddl(
        {"row_id": "bigint", **dict.fromkeys(EXPORT_FIELDS, "string")}
    ),
    "export_lines": "line_id bigint, file_name string, line_text string",
    "affiliate_claims": """
        row_id bigint, hash_claim_no string, hash_membership_no string, provider_name string,
        benefit_code string, icd_code string, claim_date string, service_date string,
        invoice_amount double, settled_amount double, amount_adjustment double""",
    "claim_saves": """
        save_id bigint, claim_id bigint, saved_at timestamp, received_at timestamp,
        facility_id bigint, insuree_id bigint, benefit_code string, icd_id bigint, icd_1_id bigint,
        date_from date, date_claimed date, audit_date date,
        claimed decimal(18,2), approved decimal(18,2)""",
    "fraud_flags": """
        claim_id bigint, is_rule_flagged boolean,
        rule_flag_reasons array<struct<name:string,description:string>>,
        anomaly_score double, is_ml_anomaly boolean, overall_risk_level string,
        created_at timestamp, updated_at timestamp""",
    "reviewer_decisions": """
        request_id bigint, claim_id bigint, reviewer_decision string, reviewer_id bigint,
        notes string, submitted_at timestamp""",
    "reviewer_overrides": """
        override_id bigint, claim_id bigint, original_risk_level string, reviewer_decision string,
        reviewer_id bigint, notes string, created_at timestamp""",
    "reviewed_claims": """
        override_id bigint, facility_id bigint, insuree_id bigint, benefit_code string,
        icd_id bigint, icd_1_id bigint, date_from date, date_claimed date, audit_date date,
        claimed decimal(18,2), approved decimal(18,2)""",
    "insurees": "insuree_id bigint, membership_no string",
    "facilities": "facility_id bigint, facility_name string",
    "icd_codes": "icd_id bigint, icd_code string, description string",
    "rule_configs": """
        rule_id bigint, rule_name string, description string, field_name string,
        rule_operator string, threshold double, threshold_list array<string>""",
    "model_versions": """
        version_id bigint, version_name string, model_file_path string, scaler_file_path string,
        precision_score double, recall_score double, f1_score double,
        training_date timestamp, is_active boolean""",
}

PROFILE_SCHEMAS = {
    "providers": "provider_name string, provider_claim_count bigint, provider_avg_inflation double",
    "members": "hash_membership_no string, member_claim_count bigint, is_frequent boolean",
    "benefits": """
        benefit_code string, claim_count bigint, invoice_count bigint, median_invoice double,
        over_3x_count bigint""",
}
