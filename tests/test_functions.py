"""Tests for column expressions on hand-picked and generated values. All strings are synthetic."""

import csv
import hashlib
import io
import math
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from support import column, parse_utc_timestamp

from claimscope.functions import dates, numeric, text


@pytest.fixture(scope="module")
def evaluate(table):
    """Return a helper that evaluates an expression on values of column `x`, in input order."""

    def evaluate_expression(expression, values, sql_type="string"):
        df = table(f"place int, x {sql_type}", list(enumerate(values)))
        return column(df.select("place", expression.alias("y")), "y", "place")

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    """Return a helper that checks an expression against an `{input: expected}` dict."""

    def assert_cases(expression, cases, sql_type="string"):
        assert dict(zip(cases, evaluate(expression, cases, sql_type))) == cases

    return assert_cases


def test_sha_hash_is_deterministic_and_does_not_normalise_input(check):
    expected = {
        x: hashlib.sha256(x.encode()).hexdigest()[:12]
        for x in ["m001", "M001 ", "007", "\xe9"]
    }
    check(text.sha_hash("x"), {"M001": "7591493c4f2a", None: "unknown", **expected})


def test_sha_hash_supports_custom_salt_and_length(check):
    salted_hash = hashlib.sha256(b"pepperM001").hexdigest()[:20]
    check(
        text.sha_hash("x", length=20, salt="pepper", missing=None),
        {"M001": salted_hash, None: None},
    )


def test_missing_as_null_requires_exact_marker_match(check):
    unchanged = {x: x for x in [" ", "na", "NA ", "NONE", "0"]}
    check(text.missing_as_null("x"), dict.fromkeys(text.MISSING_MARKERS) | unchanged)


def test_parse_money(check):
    valid_cases = {
        " KES 1,200.50 ": 1200.5,
        "1.20E+04": 12000,
        "-300": -300,
        ".5": 0.5,
        "5.": 5,
        "+1": 1,
    }
    padded_cases = {"KES\xa03,200.00\t": 3200, "7\n": 7, "K,ES2": 2}
    invalid_inputs = [
        "nan",
        "inf",
        "12d",
        "12f",
        "kes 5",
        "(5.00)",
        "",
        ".",
        "1 2",
        "0x1p3",
        "1e999",
        "\u0661",
        None,
    ]
    check(
        text.parse_money("x"),
        valid_cases | padded_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_day_first(check):
    valid_cases = {
        "03-04-2025": parse_utc_timestamp("2025-04-03"),
        "3/4/2025 7:05": parse_utc_timestamp("2025-04-03 07:05"),
        "\xa029-02-2024 23:59:59\n": parse_utc_timestamp("2024-02-29 23:59:59"),
        "28-09-2025 2:30": parse_utc_timestamp("2025-09-28 02:30"),
        "10-10-1582": parse_utc_timestamp("1582-10-10"),
    }
    out_of_range = [
        "29-02-2022",
        "00-01-2025",
        "01-13-2025",
        "01-01-0000",
        "1-1-2025 24:00",
        "1-1-2025 1:00:60",
    ]
    malformed = [
        "45870",
        "2025-04-03",
        "03-04/2025",
        "03-04-25",
        "1-1-2025  1:00",
        "1-1-2025 1:0",
        "",
        None,
    ]
    check(
        dates.parse_day_first("x"),
        valid_cases | dict.fromkeys([*out_of_range, *malformed, "x\n1-1-2025"]),
    )


def test_parse_day_first_supports_extra_formats(check):
    valid_cases = dict.fromkeys(
        ["3-4-2025", "03.04.2025 ", "3-Apr-25"], parse_utc_timestamp("2025-04-03")
    )
    check(
        dates.parse_day_first("x", ["d.M.yyyy", "d-MMM-yy"]),
        valid_cases | {"31.04.2025": None},
    )


def test_from_excel_serial(check):
    valid_cases = {
        "45870.5": parse_utc_timestamp("2025-08-01 12:00"),
        " 0 ": parse_utc_timestamp("1899-12-30"),
        "2958465": parse_utc_timestamp("9999-12-31"),
        "45870.00015625": parse_utc_timestamp("2025-08-01 00:00:14"),
        "45870.00015624999": parse_utc_timestamp("2025-08-01 00:00:13"),
        "0" * 50 + "1." + "9" * 50: parse_utc_timestamp("1900-01-01"),
    }
    invalid_cases = dict.fromkeys(
        ["2958465.1", "20250314", "9" * 60, "-1", "1e3", ".5", "5.", None]
    )
    check(dates.from_excel_serial("x"), valid_cases | invalid_cases)


def test_iso_dates_are_parsed_strictly(check):
    valid_cases = {
        "2025-01-10": parse_utc_timestamp("2025-01-10"),
        "2025-01-10 08:09:10": parse_utc_timestamp("2025-01-10 08:09:10"),
    }
    invalid_inputs = [
        "2025-1-10",
        "2025-02-30",
        "2025-01-10 08:09",
        " 2025-01-10",
        "2025-01-10\n",
        "45870",
    ]
    check(dates.coerce_timestamp("x"), valid_cases | dict.fromkeys(invalid_inputs))
    check(
        dates.coerce_timestamp("x", "date"),
        {date(2025, 1, 10): parse_utc_timestamp("2025-01-10")},
        "date",
    )


def test_date_functions_use_elapsed_days_and_utc(check):
    start = lit(parse_utc_timestamp("2025-01-01 23:00"))
    elapsed_days = {
        parse_utc_timestamp("2025-01-02 01:00"): 0,
        parse_utc_timestamp("2025-01-02 23:00"): 1,
        parse_utc_timestamp("2025-01-01 21:00"): -1,
    }
    check(dates.days_between("x", start), elapsed_days, "timestamp")
    utc_dates = {
        parse_utc_timestamp("2025-01-31 23:59"): date(2025, 1, 31),
        parse_utc_timestamp("1969-12-31 12:00"): date(1969, 12, 31),
    }
    check(dates.utc_day("x"), utc_dates, "timestamp")
    check(
        dates.utc_month("x"),
        {parse_utc_timestamp("2025-01-31 23:59"): date(2025, 1, 1)},
        "timestamp",
    )


def test_arithmetic_on_nulls_and_zeros(check):
    check(numeric.clip("x", 0, 10), {-1.0: 0, 5.0: 5, 11.0: 10, None: None}, "double")
    check(numeric.safe_ratio(lit(6.0), "x"), {3.0: 2, 0.0: None, None: None}, "double")
    check(
        numeric.finite_or_null("x"), {1.0: 1, math.nan: None, -math.inf: None}, "double"
    )
    check(
        numeric.all_finite(["x"]),
        {1.0: True, math.nan: False, math.inf: False, None: False},
        "double",
    )
    check(numeric.log_scale("x"), {1000.0: 3, 0.0: None, -1.0: None}, "double")
    check(numeric.round_half_even("x", 2), {0.125: 0.12, 0.375: 0.38}, "double")
    check(numeric.in_list_flag("x", ["A"]), {"A": 1, "a": 0, None: 0})


def test_bucket_upper_bounds_are_inclusive(check):
    bucket = numeric.bucketize("x", [0, 7, 30], ["week", "month"])
    check(
        bucket,
        {0.0: "week", 7.0: "week", 7.5: "month", 31.0: None, -1.0: None, None: None},
        "double",
    )
    with pytest.raises(ValueError, match="labels"):
        numeric.bucketize("x", [0, 7, 30], ["week"])


@pytest.mark.parametrize(("digits", "total_bits"), [(9, 53), (25, 110)])
def test_stable_sum_is_order_independent(table, digits, total_bits):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-1, digits) for _ in range(5_000)]
    totals = set()
    for num_partitions in (1, 3, 7):
        rng.shuffle(values)
        df = table("x double", [(value,) for value in values]).repartition(
            num_partitions
        )
        totals.add(df.agg(numeric.stable_sum("x", total_bits)).first()[0])
    assert totals == {math.fsum(values)}


@pytest.mark.parametrize(
    "values", [[], [1e-30, 2e-30], [1e305, 1e305], [-math.inf, 1.5]]
)
def test_stable_sum_handles_extreme_values(table, values):
    df = table("x double", [(value,) for value in [*values, None]])
    assert df.agg(numeric.stable_sum("x")).first()[0] == sum(values)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\r\n\\\xe9'), min_size=1, max_size=5),
        min_size=25,
        max_size=25,
    )
)
def test_parse_csv_fields_round_trips_csv_writer_output(evaluate, records):
    def format_csv_line(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        format_csv_line(fields, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for fields in records
    ]
    assert evaluate(text.parse_csv_fields("x"), lines) == records * 2


def test_parse_csv_fields_rejects_invalid_quoting_and_handles_long_fields(check):
    long_field = {'"' + 'a""' * 50_000 + '",b': ['a"' * 50_000, "b"]}
    check(
        text.parse_csv_fields("x"),
        dict.fromkeys(['a"b', '"a"b', '"a', ' "a"', "a\nb"]) | long_field,
    )


def test_row_digest_distinguishes_values_shifted_across_columns(table):
    rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("1:a", None, 0.0),
        ("a", None, -0.0),
    ]
    df = table("a string, b string, c double", rows)
    digests = column(
        df.select(text.row_digest(dict(df.dtypes)).alias("digest")), "digest"
    )
    assert len(set(digests[:4])) == 4 and digests[4] == digests[0]
