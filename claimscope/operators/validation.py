"""Checks that stop a job before it writes something unusable."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit, struct

from claimscope.functions.columns import quoted


class IncompleteFeaturesError(ValueError):
    """Some feature values are null, NaN or infinite; `counts` says how many per column."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"null or infinite values remain in feature columns: {counts}")
        self.counts = counts


def require_columns(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return `rows`, or raise `ValueError` naming the columns it lacks. Runs no job."""
    present = set(rows.columns)
    if absent := [name for name in columns if name not in present]:
        raise ValueError(f"input is missing required columns: {', '.join(absent)}")
    return rows


def completeness_report(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature, its null-or-NaN and infinite values, and whether the table `may_save`."""

    def counts(name: str):
        value = f"double({quoted(name)})"
        return struct(
            lit(name).alias("feature"),
            expr("count(*) AS row_count"),
            expr(f"count_if({value} IS NULL OR isnan({value})) AS null_count"),
            expr(f"count_if(abs({value}) = double('infinity')) AS infinite_count"),
        )

    return rows.agg(array(*map(counts, features)).alias("checks")).selectExpr(
        "inline(checks)",
        "forall(checks, c -> c.null_count + c.infinite_count = 0) AS may_save",
    )


def count_invalid_values(rows: DataFrame, features: Sequence[str]) -> dict[str, int]:
    """The number of null, NaN and infinite values of each feature that has any."""
    report = completeness_report(rows, features).collect()
    counts = {row.feature: row.null_count + row.infinite_count for row in report}
    return {feature: count for feature, count in counts.items() if count}


def assert_complete(rows: DataFrame, features: Sequence[str]) -> None:
    """Raise `IncompleteFeaturesError` unless every feature value is a finite number."""
    if counts := count_invalid_values(rows, features):
        raise IncompleteFeaturesError(counts)
