"""Exact-size samples and splits that depend only on a seed and row IDs, not on partitioning."""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    try_element_at,
    when,
    xxhash64,
)

from claimscope.functions.columns import ColumnOrName
from claimscope.operators.quantiles import values_at_ranks
from claimscope.operators.reshape import unpivot_columns

DEFAULT_SEED = 42
MAX_CLASSES = 1_000


def sampling_hash(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform 64-bit hash per row. Different salts give independent hashes."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return `sampling_hash` scaled to [0, 1)."""
    return shiftrightunsigned(sampling_hash(seed, salt, *key_cols), 11) / 2.0**53


def oversampling_fraction(sample_size: int, total_rows: int) -> float:
    """Return a sampling fraction large enough to select at least `sample_size` rows.

    The margin is ten standard deviations, so the probability of too few rows is below 1e-20.
    """
    return min(
        (sample_size + 10 * math.sqrt(sample_size) + 100) / max(total_rows, 1), 1.0
    )


def sample_rows(
    df: DataFrame, sample_size: int, seed: int = DEFAULT_SEED, id_col: str = "row_id"
) -> DataFrame:
    """Sample exactly `sample_size` rows without replacement, or all rows if there are fewer."""
    random_value = uniform(seed, "sample", id_col)
    # Pre-filter so that each task does not send its own `sample_size` rows to the final task.
    candidates_df = df.filter(
        random_value < oversampling_fraction(sample_size, df.count())
    )
    return candidates_df.orderBy(random_value, id_col).limit(sample_size)


class SplitPlan(NamedTuple):
    """Train and test row counts per class."""

    train: dict
    test: dict


def plan_split(
    df: DataFrame, test_size: float = 0.2, stratify: str | None = None
) -> SplitPlan:
    """Allocate ceil(n * `test_size`) test rows across `stratify` classes by largest remainder.

    Ties go to the smaller class value. Without `stratify`, all rows belong to class 0.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, got {test_size}"
        )
    counts_df = (
        df.select(_class_column(stratify).alias("class")).groupBy("class").count()
    )
    class_sizes = dict(counts_df.limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) > MAX_CLASSES or None in class_sizes:
        raise ValueError(
            f"{stratify} must have at most {MAX_CLASSES} classes and no nulls"
        )

    total_rows = sum(class_sizes.values())
    n_test = math.ceil(total_rows * Fraction(str(test_size)))
    test_counts = {
        label: n_test * size // total_rows for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(n_test * class_sizes[label] % total_rows), label),
    )
    for label in by_remainder[: n_test - sum(test_counts.values())]:
        test_counts[label] += 1
    return SplitPlan(
        {label: size - test_counts[label] for label, size in class_sizes.items()},
        test_counts,
    )


def split(
    df: DataFrame,
    test_size: float | SplitPlan = 0.2,
    seed: int = DEFAULT_SEED,
    stratify: str | None = None,
    id_col: str = "row_id",
) -> DataFrame:
    """Add a random `side` column ('train' or 'test') with the exact counts from `plan_split`.

    The input rows are not shuffled: `values_at_ranks` finds each class's hash cutoff, so `side`
    is a plain column expression. Distinct integer IDs never hash to the same value.
    """
    plan = (
        test_size
        if isinstance(test_size, SplitPlan)
        else plan_split(df, test_size, stratify)
    )
    if not plan.test:
        return df.withColumn("side", lit("train"))
    row_hash = sampling_hash(seed, "split", id_col)
    hashes_df = df.select(
        _class_column(stratify).alias("class"), row_hash.alias("ticket")
    )
    hashes_df = unpivot_columns(
        hashes_df, ["ticket"], keep=["class"], sql_type="bigint"
    )

    cutoff_ranks = array(_lookup_by_class(plan.test, col("class")) - 1)
    cutoffs_df = values_at_ranks(
        hashes_df, "value", ["column_name", "class"], cutoff_ranks
    )
    cutoff = _lookup_by_class(
        dict(cutoffs_df.select("class", "value").collect()), _class_column(stratify)
    )
    return df.withColumn("side", when(row_hash <= cutoff, "test").otherwise("train"))


def _class_column(stratify: str | None) -> Column:
    return col(stratify) if stratify else lit(0)


def _lookup_by_class(values_by_class: dict, class_col: Column) -> Column:
    mapping = map_from_arrays(
        lit(list(values_by_class)), lit(list(values_by_class.values()))
    )
    return try_element_at(mapping, class_col)
