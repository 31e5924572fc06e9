"""String cleaning, parsing and hashing: missing-value markers, amounts, pseudonyms and CSV records."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

from claimscope.functions.columns import ColumnOrName, as_column, null_if, quoted

# Placeholders that spreadsheets and data tools use for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Patterns use possessive quantifiers to avoid backtracking and recursion on very long strings.
PADDING_PATTERN = r"\p{IsWhite_Space}*+"
DECIMAL_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
# An amount that needs no cleaning and cannot overflow.
PLAIN_AMOUNT_PATTERN = r"^\d{1,18}+(?:\.\d++)?+\z"
CSV_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
CSV_FIELD_PATTERN = rf'(?>"{CSV_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
# As in most CSV parsers, a quote that does not start a field is a literal, e.g. `5" pipe`.
LENIENT_CSV_FIELD_PATTERN = rf'(?>"{CSV_QUOTED_TEXT_PATTERN}"|(?!")[^,\r\n]*+)'


def missing_as_null(col_name: str) -> Column:
    """Replace empty strings and the other `MISSING_MARKERS` in a string column with null."""
    column = quoted(col_name)
    max_length = max(map(len, MISSING_MARKERS))
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return expr(
        f"if(octet_length({column}) <= {max_length} AND {column} IN ({markers}), NULL, {column})"
    )


def sha_hash(
    value: ColumnOrName,
    *,
    length: int = 12,
    salt: str = "",
    missing: str | None = "unknown",
) -> Column:
    """Return a stable pseudonym: the first `length` hex digits of the SHA-256 of the value as a string.

    With 12 digits, collisions become likely at around 20 million distinct values. Short identifiers
    can be brute-forced unless a secret `salt` is set. Nulls are replaced with `missing`.
    """
    text = as_column(value).cast("string")
    if salt:
        text = concat(lit(salt), text)
    return coalesce(substring(sha2(text, 256), 1, length), lit(missing))


def extract_full_match(
    text: ColumnOrName, pattern: str, padding: str = PADDING_PATTERN
) -> Column:
    """Strip `padding` and return the remaining text if it fully matches `pattern`, else null."""
    return null_if(regexp_extract(text, rf"^{padding}({pattern}){padding}\z", 1), "")


def parse_money(text: ColumnOrName, currency: str = "KES") -> Column:
    """Parse an amount such as ' KES 1,200.50 ' as a finite double; null if invalid."""
    stripped = replace(replace(text, lit(",")), lit(currency))
    parsed = null_if(
        extract_full_match(stripped, DECIMAL_NUMBER_PATTERN).cast("double"),
        math.inf,
        -math.inf,
    )
    raw_text = as_column(text).cast("string")
    return when(
        raw_text.rlike(PLAIN_AMOUNT_PATTERN), raw_text.cast("double")
    ).otherwise(parsed)


def parse_csv_fields(
    record: ColumnOrName, field_pattern: str = CSV_FIELD_PATTERN
) -> Column:
    """Split a CSV record into unquoted fields; null unless every field matches `field_pattern`.

    The default follows RFC 4180. Spark's own CSV parser tolerates stray and unclosed quotes, so it
    cannot identify the malformed records to quarantine.
    """

    def unquote(text: Column) -> Column:
        unescaped = replace(substring(text, 2, F.length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unescaped).otherwise(text)

    record = as_column(record)
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({field_pattern})"), 1)
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    is_valid = record.rlike(rf"^{field_pattern}(?:,{field_pattern})*+\z")
    return when(is_plain, split(record, ",")).when(is_valid, transform(fields, unquote))


def header_name(text: ColumnOrName) -> Column:
    """Normalize a header such as ' CLAIM AUDIT DATE ' to the column name `claim_audit_date`."""
    return translate(
        trim(text), string.ascii_uppercase + " ", string.ascii_lowercase + "_"
    )


def row_digest(column_types: dict[str, str]) -> Column:
    """Compute a 32-byte SHA-256 row hash. `column_types` maps the columns to hash to their SQL types.

    Values are length-prefixed, so distinct rows never have the same encoding.
    """
    parts = []
    for name, sql_type in column_types.items():
        canonical_template = {"timestamp": "unix_micros({})", "double": "{} + 0d"}.get(
            sql_type, "{}"
        )
        string_expr = f"string({canonical_template.format(quoted(name))})"
        parts += [f"string(coalesce(octet_length({string_expr}), -1))", string_expr]
    return expr(f"unhex(sha2(concat_ws(':', {', '.join(parts)}), 256))")
