"""Compare each named query with its reference SQL, exactly or within an error tolerance."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from support import assert_same_rows, connect_duckdb, records, run_queries

from claimscope.plans import cross_check
from claimscope.plans.catalog import named_queries

QUERIES = named_queries()


@pytest.fixture(scope="module")
def stated(odd_dir):
    """Return a function that runs a reference SQL statement in DuckDB by name."""
    connection = connect_duckdb(odd_dir)
    return lambda name: connection.sql(
        cross_check.build_statement(name)
    ).to_arrow_table()


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return lambda name, **settings: QUERIES[name](spark, odd_dir, **settings)


@pytest.fixture(scope="module")
def results(request, spark, odd_dir):
    """Run only the queries whose SQL comparison tests are selected in this session."""
    selected_tests = (
        item
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    )
    return run_queries(
        spark, odd_dir, (item.callspec.params["name"] for item in selected_tests)
    )


@pytest.mark.parametrize("name", list(filter(cross_check.has_statement, QUERIES)))
def test_query_equals_its_sql(results, stated, name):
    assert_same_rows(results[name].result(), stated(name))


def is_within_rank_error(
    sorted_values: list[float], estimate: float, quantile: float, relative_error: float
) -> bool:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_quantiles_are_within_rank_error(run, stated):
    amounts = stated("parse_claim_amounts")
    actual_rows = run("approx_amount_quantiles").collect()
    assert len(actual_rows) == 16
    for row in actual_rows:
        sorted_values = sorted(amounts[row.column_name].drop_null().to_pylist())
        assert row.value_count == len(sorted_values)
        assert is_within_rank_error(sorted_values, row.estimate, row.pct / 100, 0.001)


def test_approx_cardinalities_are_within_tolerance(run, stated):
    claims = stated("typed_export").to_pylist()
    actual_rows = run("approx_entity_cardinalities").collect()
    assert {row.claim_month for row in actual_rows} == {"all"} | {
        str(claim["claim_date"])[:7] for claim in claims if claim["claim_date"]
    }
    for month, row_count, *estimates in actual_rows:
        month_claims = [
            claim for claim in claims if month in ("all", str(claim["claim_date"])[:7])
        ]
        assert row_count == len(month_claims)
        for column_name, estimate in zip(
            ["hash_membership_no", "hash_claim_no", "provider_name", "icd_code"],
            estimates,
        ):
            assert estimate == pytest.approx(
                len({claim[column_name] for claim in month_claims} - {None}),
                rel=0.05,
                abs=2,
            )


def test_invoice_settled_sample_matches_source_amounts(run, stated):
    amounts_by_row_id = {
        row["row_id"]: row for row in stated("parse_claim_amounts").to_pylist()
    }
    sample = run("invoice_settled_sample", count=300).collect()
    assert len({row.row_id for row in sample}) == 300
    expected_limit = min(
        500_000, np.quantile([row.invoice_amount for row in sample], 0.99)
    )
    for row_id, invoice, settled, is_suspicious, axis_limit in sample:
        assert (invoice, settled) == (
            amounts_by_row_id[row_id]["invoice_amount"],
            amounts_by_row_id[row_id]["settled_amount"],
        )
        assert is_suspicious == (
            settled < invoice * 0.8
        ) and axis_limit == pytest.approx(expected_limit)


def test_windowed_saves_drop_only_late_events(run, stated):
    actual_counts = {
        (row["facility_id"], row["window_start"].date()): row["save_count"]
        for row in records(run("stream_windowed_saves"))
    }
    bounds = {
        (row["facility_id"], row["first_day"]): row
        for row in stated("windowed_save_bounds").to_pylist()
    }
    assert actual_counts.keys() <= bounds.keys()
    assert all(
        row["punctual_saves"] <= actual_counts.get(key, 0) <= row["all_saves"]
        for key, row in bounds.items()
    )
