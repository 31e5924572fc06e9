"""Transform a raw export into pseudonymised, typed and deduplicated claims.

Only deduplication requires a shuffle; every other step is a projection or a filter.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from claimscope.functions.columns import quoted
from claimscope.functions.dates import (
    coerce_timestamp,
    from_excel_serial,
    parse_day_first,
)
from claimscope.functions.numeric import finite_or_null, as_flag
from claimscope.functions.text import parse_money, row_digest, sha_hash
from claimscope.operators.duplicates import drop_exact_duplicates
from claimscope.operators.validation import require_columns
from claimscope.schemas import (
    CLEANED_TYPES,
    DATE_FIELDS,
    EXPORT_FIELDS,
    MONEY_FIELDS,
    SERIAL_DATE_FIELDS,
)
from claimscope.sources.tables import normalize_names, null_missing_markers

Hasher = Callable[[str], Column]

DEFAULT_CURRENCY = "KES"

# A claim settled for less than this fraction of its invoice amount is flagged as suspicious.
SUSPICIOUS_SETTLEMENT_RATIO = 0.8

# Columns containing personal names (PII).
NAME_COLUMNS = ("patient_name", "principal_member")

# Maps each identifier column to the pseudonym column that replaces it.
PSEUDONYM_COLUMNS = {
    "membership_no": "hash_membership_no",
    "invoice_number": "hash_invoice_no",
    "claim_no": "hash_claim_no",
    "policy_code": "hash_policy_code",
}

# Defaults for values missing from the export.
FILL_VALUES = {
    "plan_name": "UNKNOWN",
    "icd_code": "UNKNOWN",
    "diagnosis": "UNKNOWN",
    "payee": "UNKNOWN",
    "group_name": "INDIVIDUAL",
    "notes": "",
    "diagnosis_code": "OTHERS",
}

# String columns required by the cleaning steps that run after deduplication.
CLEANING_TEXT_COLUMNS = ("prod_currency", "inv_currency", "benefit_code", "icd_code")

REQUIRED_FIELDS = tuple(
    name for name in EXPORT_FIELDS if name not in (*NAME_COLUMNS, "doctor")
)


def drop_columns(rows: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Drop `columns` if present. Defaults to the personal name columns."""
    return rows.drop(*columns)


def pseudonymize(
    rows: DataFrame,
    mapping: Mapping[str, str] = PSEUDONYM_COLUMNS,
    hasher: Hasher = sha_hash,
) -> DataFrame:
    """Replace each identifier column in `mapping` with a hashed column under its mapped name."""
    pseudonyms = {target: hasher(source) for source, target in mapping.items()}
    return require_columns(rows, mapping).withColumns(pseudonyms).drop(*mapping)


def anonymize(
    raw: DataFrame,
    mapping: Mapping[str, str] = PSEUDONYM_COLUMNS,
    hasher: Hasher = sha_hash,
) -> DataFrame:
    """Prepare an export for sharing: drop names, null out missing-value markers and hash IDs."""
    redacted = drop_columns(normalize_names(raw))
    return pseudonymize(null_missing_markers(redacted), mapping, hasher)


def parse_dates(
    rows: DataFrame,
    columns: Sequence[str] = DATE_FIELDS,
    serial_columns: Sequence[str] = SERIAL_DATE_FIELDS,
    formats: Sequence[str] = (),
) -> DataFrame:
    """Parse day-first date columns, falling back to Excel serial dates for `serial_columns`."""
    dtypes = dict(rows.dtypes)

    def parse_column(name: str) -> Column:
        if dtypes[name].startswith(("timestamp", "date")):
            return coerce_timestamp(name, dtypes[name])
        if name in serial_columns:
            return coalesce(parse_day_first(name, formats), from_excel_serial(name))
        return parse_day_first(name, formats)

    return rows.withColumns({name: parse_column(name) for name in columns})


def parse_amounts(
    rows: DataFrame,
    columns: Sequence[str] = MONEY_FIELDS,
    currency: str = DEFAULT_CURRENCY,
) -> DataFrame:
    """Convert string or numeric amount columns to finite doubles, or null if invalid."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                parse_money(name, currency)
                if dtypes[name] == "string"
                else finite_or_null(name)
            )
            for name in columns
        }
    )


def repair_service_date(claims: DataFrame) -> DataFrame:
    """Fill null service dates with the claim date and flag the affected rows."""
    return claims.withColumns(
        {
            "service_date_invalid": as_flag(isnull("service_date")),
            "service_date": coalesce("service_date", "claim_date"),
        }
    )


def is_in_currency(currency: str = DEFAULT_CURRENCY) -> Column:
    """Return a predicate that is true when both the product and invoice are in `currency`."""
    return (col("prod_currency") == currency) & (col("inv_currency") == currency)


def filter_currency(claims: DataFrame, currency: str = DEFAULT_CURRENCY) -> DataFrame:
    """Filter claims to a single currency so that amounts are comparable."""
    return claims.filter(is_in_currency(currency))


def require_present(rows: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null."""
    return rows.filter(isnotnull(column))


def add_adjustment(claims: DataFrame) -> DataFrame:
    """Add the pre-audit adjustment amount and flag. The flag is 1 if either amount is null."""
    billed = col("invoice_amount")
    corrected = col("inv_amount")
    return claims.withColumns(
        {
            "amount_adjustment": billed - corrected,
            "had_pre_audit_adjustment": as_flag(billed != corrected, unknown=1),
        }
    )


def underpaid_flag(
    invoice_col: str, settled_col: str, ratio: float = SUSPICIOUS_SETTLEMENT_RATIO
) -> Column:
    """Return 1 if strictly less than `ratio` of the invoice was settled; 0 for missing amounts."""
    return as_flag(finite_or_null(settled_col) < finite_or_null(invoice_col) * ratio)


def add_suspicious(
    claims: DataFrame, ratio: float = SUSPICIOUS_SETTLEMENT_RATIO
) -> DataFrame:
    """Add `is_suspicious` as a proxy label, since insurers rarely record fraud labels."""
    return claims.withColumn(
        "is_suspicious", underpaid_flag("invoice_amount", "settled_amount", ratio)
    )


def add_missing_flag(rows: DataFrame, column: str) -> DataFrame:
    """Add a `<column>_missing` indicator to record nulls before `fill_defaults` replaces them."""
    return rows.withColumn(f"{column}_missing", as_flag(isnull(column)))


def fill_defaults(
    claims: DataFrame, values: Mapping[str, str] = FILL_VALUES
) -> DataFrame:
    """Fill nulls in descriptive columns with default values."""
    return claims.fillna(dict(values))


def prepare_claims(
    raw: DataFrame, currency: str = DEFAULT_CURRENCY, hasher: Hasher = sha_hash
) -> DataFrame:
    """Parse and anonymise an export so that differently formatted duplicates compare equal."""
    # In this order no column is referenced twice, so Spark collapses all steps into one projection.
    export = require_columns(normalize_names(raw), REQUIRED_FIELDS)
    return anonymize(
        parse_amounts(parse_dates(export), currency=currency), hasher=hasher
    )


def deduplicate_claims(prepared: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate prepared claims on all columns except `row_id`, keeping the first occurrence."""
    id_col = "row_id" if "row_id" in prepared.columns else None
    return drop_exact_duplicates(prepared, id_col, copies)


def finalize_claims(
    deduplicated: DataFrame, currency: str = DEFAULT_CURRENCY
) -> DataFrame:
    """Filter by currency and non-null benefit code, repair dates, derive signals and fill nulls."""
    claims = (
        deduplicated.transform(filter_currency, currency)
        .transform(require_present, "benefit_code")
        .transform(repair_service_date)
        .transform(add_adjustment)
        .transform(add_suspicious)
        .transform(add_missing_flag, "icd_code")
        .transform(fill_defaults)
        .drop("doctor")
    )
    schema_columns = [name for name in CLEANED_TYPES if name in claims.columns]
    return claims.select(*map(quoted, dict.fromkeys(schema_columns + claims.columns)))


def clean_claims(
    raw: DataFrame, currency: str = DEFAULT_CURRENCY, hasher: Hasher = sha_hash
) -> DataFrame:
    """Run the full cleaning pipeline. Columns outside the schema are passed through."""
    # Duplicates have the same currency, so this filter can run first and be pushed down to the scan.
    export = filter_currency(
        require_columns(normalize_names(raw), REQUIRED_FIELDS), currency
    )
    return finalize_claims(
        deduplicate_claims(prepare_claims(export, currency, hasher)), currency
    )


def clean_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` of `clean_claims`, shuffling unused string columns as one hash per row."""
    export = filter_currency(require_columns(normalize_names(raw), REQUIRED_FIELDS))
    prepared = prepare_claims(export)
    other_dtypes = prepared.drop(*columns, *CLEANING_TEXT_COLUMNS).dtypes
    unused_dtypes = {
        name: sql_type for name, sql_type in other_dtypes if sql_type == "string"
    }
    null_columns = dict.fromkeys(unused_dtypes, lit(None).cast("string"))
    pruned = prepared.withColumns(
        {"_digest": row_digest(unused_dtypes), **null_columns}
    )
    return finalize_claims(deduplicate_claims(pruned)).select(*columns)
