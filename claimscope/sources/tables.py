"""Read and write claim tables as Parquet or as CSV with a header."""

from collections import Counter
from collections.abc import Mapping, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    min_by,
    monotonically_increasing_id,
    transform,
)

from claimscope.functions.columns import as_column, quoted
from claimscope.functions.dates import coerce_timestamp
from claimscope.functions.text import (
    LENIENT_CSV_FIELD_PATTERN,
    parse_csv_fields,
    header_name,
    missing_as_null,
)
from claimscope.operators.joins import group_stats, join_group_stats
from claimscope.operators.ordering import add_ordered_window_columns
from claimscope.operators.validation import require_columns
from claimscope.schemas import TABLE_SCHEMAS
from claimscope.session import apply_runtime_defaults
from claimscope.sources.commit_log import COMMIT_NO, committed_folders
from claimscope.sources.csv_records import read_csv_records
from claimscope.sources.files import is_parquet, require_safe_overwrite
from claimscope.sources.scratch import materialize, parquet_writer, pin

# RFC 4180, with Spark's default whitespace trimming disabled.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}
# Without this option, the reader treats a NUL character inside quotes as an escape and drops it.
CSV_READ_DIALECT = {**CSV_DIALECT, "charToEscapeQuoteEscaping": '"'}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet with the declared schema of the table `name`."""
    return apply_runtime_defaults(spark).read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from `data_dir`."""
    return read_table(spark, table_path(data_dir, name), name)


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from `data_dir`."""
    return [load_table(spark, data_dir, name) for name in names]


def normalize_names(rows: DataFrame) -> DataFrame:
    """Normalize column names to snake_case, e.g. 'CLAIM AUDIT DATE' to `claim_audit_date`."""
    names = [
        name.lstrip("\ufeff").strip().lower().replace(" ", "_") for name in rows.columns
    ]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"several columns would be named {', '.join(duplicates)}")
    return rows if names == rows.columns else rows.toDF(*names)


def null_missing_markers(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace empty strings and markers like 'N/A' with null, by default in all string columns."""
    if columns is None:
        columns = [name for name, sql_type in rows.dtypes if sql_type == "string"]
    return rows.withColumns({name: missing_as_null(name) for name in columns})


def read_claims(
    spark: SparkSession,
    path: str,
    *,
    columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    many_passes: bool = False,
) -> DataFrame:
    """Read claims from Parquet, an append-only `CommitLog`, or CSV files with a common header.

    Column names are normalized. CSV fields are read as strings to preserve leading zeros in
    identifiers, and missing-value markers become null. `types` casts columns by name, `columns`
    selects them, and `row_id` is generated if absent. For CSV it is the 1-based record number
    across all files in path order.

    The same CSV parser is used regardless of input size. Blank lines are skipped, short records
    are padded with nulls, and a quote inside an unquoted field is treated as a literal. Other
    invalid quoting or a record with too many fields raises `ValueError`. With `many_passes`, input
    that is CSV or needs a generated `row_id` is materialized to scratch storage.
    """
    commit_paths = committed_folders(apply_runtime_defaults(spark), path)
    is_csv = not commit_paths and not is_parquet(spark, path)
    if commit_paths:
        rows = spark.read.parquet(*commit_paths).drop(COMMIT_NO)
    elif is_csv:
        rows = null_missing_markers(_read_csv(spark, path))
    else:
        rows = normalize_names(spark.read.parquet(path))
    needs_row_id = "row_id" not in rows.columns
    if needs_row_id:
        rows = rows.select((monotonically_increasing_id() + 1).alias("row_id"), "*")

    target_types = {"row_id": "bigint", **(types or {})}
    rows = rows.withColumns(
        {
            name: _cast_column(name, source_type, target_types[name])
            for name, source_type in rows.dtypes
            if target_types.get(name, source_type) != source_type
        }
    )
    if columns is not None:
        rows = require_columns(rows, columns).select(*map(quoted, columns))
    return (
        materialize(rows, "input") if many_passes and (is_csv or needs_row_id) else rows
    )


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV files into string columns, eagerly validating every record."""
    records = read_csv_records(spark, path, field=LENIENT_CSV_FIELD_PATTERN).filter(
        "line_text != ''"
    )
    fields = parse_csv_fields("line_text", LENIENT_CSV_FIELD_PATTERN).alias("fields")
    records = materialize(records.select("line_id", "file_name", fields), "records")
    header_aggs = F.min("line_id").alias("header_id"), min_by(
        "fields", "line_id"
    ).alias("header")
    file_headers = pin(group_stats(records, ["file_name"], *header_aggs), "headers")
    headers = (
        file_headers.select(transform("header", header_name))
        .distinct()
        .limit(2)
        .collect()
    )
    if len(headers) > 1:
        raise ValueError(f"the files at {path} have different headers")
    if not headers or (names := headers[0][0]) is None:
        raise ValueError(f"the files at {path} have no readable header")

    data_df = join_group_stats(
        records, file_headers.drop("header"), ["file_name"]
    ).filter("line_id != header_id")
    malformed_df = data_df.filter(
        f"fields IS NULL OR size(fields) > {len(names)}"
    ).orderBy("line_id")
    if bad_record := malformed_df.selectExpr(
        "file_name", "line_id - header_id AS lines"
    ).first():
        raise ValueError(
            f"{bad_record.file_name} has invalid quoting or too many fields, "
            f"in line {bad_record.lines} after its header"
        )
    output_columns = [
        get("fields", i).alias(name or f"_c{i}") for i, name in enumerate(names)
    ]
    if "row_id" not in names:
        data_df = add_ordered_window_columns(
            data_df.select("line_id", "fields"), ["line_id"], number="row_id"
        )
        output_columns.insert(0, col("row_id"))
    return normalize_names(data_df.select(*output_columns))


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if target_type == "timestamp":
        return coerce_timestamp(name, source_type)
    if source_type == "string" and target_type in ("int", "bigint"):
        # Cast via decimal because tools without nullable integers write them as '12.0'.
        return as_column(name).try_cast("decimal(38,0)").try_cast(target_type)
    return as_column(name).try_cast(target_type)


def write_claims(rows: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write a table as 'parquet' or 'csv', overwriting previous output, and read it back."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"file_format must be 'parquet' or 'csv', got {file_format!r}")
    require_safe_overwrite(path, rows)
    reader = rows.sparkSession.read.schema(rows.schema)
    if file_format == "parquet":
        parquet_writer(rows).mode("overwrite").parquet(path)
        return reader.parquet(path)
    rows.write.mode("overwrite").options(**CSV_DIALECT).csv(path)
    # A `nullValue` that matches no field lets the reader distinguish empty strings ("") from null.
    reader = reader.options(**CSV_READ_DIALECT, nullValue=uuid4().hex)
    return reader.csv(path, multiLine=True, lineSep="\n")
