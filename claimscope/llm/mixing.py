"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

A document's sampling rate is its expected number of copies in the mix. Among all capped rates that
meet each source's target word count, entropy balancing (Hainmueller, 2012) picks those that
minimise the KL divergence from a uniform rate. They are exponentially tilted by document size,

    rate = min(cap, uniform rate * exp(tilt * size)),

with one tilt per source, found by solving the convex dual with Newton's method. As a result, long
documents are the first to be dropped when downsampling and the first repeated when upsampling.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from claimscope.operators.joins import GROUP_ROWS, group_stats, join_group_stats
from claimscope.session import shuffle_partitions, apply_runtime_defaults
from claimscope.sources.scratch import materialize

# A document's size is its word count: the number of matches of this pattern.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Newton's method stops when the expected word count is within this relative error or 0.01 words.
TOLERANCE = 1e-7
MAX_STEPS = 100

# Number of priority bands per shuffle partition used to rank a source's documents.
_BANDS_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus word count, split across sources by weight.

    `weights` maps sources to weights; unlisted sources get 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. Each document is sampled at most
    `max_copies` times; any resulting shortfall is redistributed among the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_copies: int = 2

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(values, default=-1) < 0 or self.budget <= 0 or self.max_copies < 1:
            raise ValueError(f"{self} is not a usable mix")


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `rate` and `copies` for each row.

    `copies` is the rate rounded up or down so that a source's sampled word count (`taken`) is
    within half a document of its `target`. Sampling is based on id hashes, so results are
    deterministic regardless of partitioning.

    Null is treated as a separate source. Null texts and texts without words have size 0 and are
    never sampled. Rows with the same id, source and size are rounded together, as if they were one
    longer document. Other columns are ignored.
    """
    sizes = materialize(_compute_doc_sizes(docs), "sizes")
    rounded = _with_copies(sizes, _build_source_plan(sizes, mix), mix)
    taken = (col("copies") * col("size")).alias("taken")
    return rounded.select(
        "doc_id", "size", "source_size", "target", taken, "rate", "copies"
    )


def apply_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each row of `docs` unchanged, repeated `copies` times as computed by `plan_mix`."""
    plan = _build_source_plan(materialize(_compute_doc_sizes(docs), "sizes"), mix)
    rounded = _with_copies(
        _compute_doc_sizes(docs, struct("*").alias("row")), plan, mix
    )
    return rounded.select(inline(array_repeat("row", col("copies"))))


def _compute_doc_sizes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ids, word counts and a non-null source `key` that sorts the null source last."""
    apply_runtime_defaults(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(concat(lit("+"), col("source").cast("string")), lit("~")).alias("key"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        *extra_cols,
    )


def _build_source_plan(sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's size, target, tilt and priority cutoff for rounding rates up."""
    sources = group_stats(sizes, ["key"], F.sum("size").alias("source_size"))
    sources = _with_targets(_with_weights(materialize(sources, "sources"), mix), mix)
    sources = materialize(sources, "targets")
    tilts = materialize(
        sources.join(_solve_dual(sizes, sources, mix), "key", "left"), "tilts"
    )
    cutoffs = _rounding_cutoffs(_with_rates(sizes, tilts, mix))
    return materialize(tilts.join(cutoffs, "key", "left"), "mix-plan")


def _with_weights(sources: DataFrame, mix: MixConfig) -> DataFrame:
    if isinstance(mix.weights, Mapping):
        keys = lit(["~" if source is None else f"+{source}" for source in mix.weights])
        weights = map_from_arrays(
            keys, lit([float(weight) for weight in mix.weights.values()])
        )
        return sources.withColumn("weight", zeroifnull(try_element_at(weights, "key")))

    # Source cardinality can be very high (e.g. web hosts), so assign row numbers per partition.
    partitioned = sources.repartitionByRange("key").withColumn(
        "slice", spark_partition_id()
    )
    partitioned = materialize(partitioned, "sorted-sources")
    offset = F.sum("count").over(Window.orderBy("slice")) - col("count")
    offsets = (
        partitioned.groupBy("slice").count().select("slice", offset.alias("before"))
    )
    row_idx = (
        col("before")
        + row_number().over(Window.partitionBy("slice").orderBy("key"))
        - 1
    )
    weight_array = lit([float(weight) for weight in mix.weights])
    weight = get(weight_array, (row_idx % len(mix.weights)).cast("int")).alias("weight")
    return partitioned.join(broadcast(offsets), "slice").select(
        *sources.columns, weight
    )


def _with_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Allocate a `target` word count to each source by water-filling.

    The words per unit of weight increase until the uncapped sources use the remaining budget.
    """
    size = col("source_size")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = level * weight >= mix.max_copies * size
        remaining = mix.budget * F.sum(size) - mix.max_copies * F.sum(
            when(is_capped, size).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, _stable_sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(level * weight, (mix.max_copies * size).cast("double"))
            return sources.withColumn("target", target).drop("weight")
        level = next_level


def _stable_sum(values: Column) -> Column:
    """Sum doubles as decimals so the result does not depend on row order."""
    return F.sum(values.cast("decimal(38,14)")).cast("double")


def _tilted_rate(mix: MixConfig) -> Column:
    exponent = col("tilt") * col("size")
    is_capped = exponent >= log(mix.max_copies / mix.budget)
    return when(is_capped, float(mix.max_copies)).otherwise(mix.budget * exp(exponent))


def _solve_dual(sizes: DataFrame, sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Solve for the `tilt` of each source whose target is strictly between zero and its cap.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. Each iteration is one aggregation over the distinct sizes of all sources. The gradient
    grows exponentially, so the Newton step is taken in log space, falling back to bisection if it
    leaves the interval that brackets the solution.
    """
    size = col("size")
    target = col("target")
    tilt = col("tilt")
    histogram = (
        sizes.filter("size > 0")
        .groupBy("key", "size")
        .agg(F.sum("size").alias("words"))
    )
    histogram = materialize(histogram, "size-histogram")
    size_range = group_stats(
        histogram, ["key"], F.min(size).alias("min"), F.max(size).alias("max")
    )

    # The tilts that give the shortest and the longest document the mean rate bracket the solution.
    mean_exponent = F.log(target / col("source_size") / mix.budget)
    long_tilt = mean_exponent / col("max")
    short_tilt = mean_exponent / col("min")
    bounds = least(long_tilt, short_tilt).alias("low"), greatest(
        long_tilt, short_tilt
    ).alias("high")
    state = (
        sources.filter((target > 0) & (target < mix.max_copies * col("source_size")))
        .drop(GROUP_ROWS)
        .join(size_range, "key")
        .select("key", GROUP_ROWS, target, long_tilt.alias("tilt"), *bounds)
    )
    state = materialize(state, "dual")

    rate = _tilted_rate(mix)
    words = col("words") * rate
    slopes = when(rate < mix.max_copies, size * words)
    aggs = _stable_sum(words).alias("expected"), _stable_sum(slopes).alias("slope")
    expected = col("expected")
    converged = F.abs(expected - target) <= greatest(TOLERANCE * target, lit(0.01))
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton = tilt - try_divide(F.log(expected / target) * expected, col("slope"))
    next_tilt = (
        when(converged, tilt)
        .when(newton.between(low, high), newton)
        .otherwise((low + high) / 2)
    )
    for _ in range(MAX_STEPS):
        joined = join_group_stats(histogram, state, ["key"], "inner")
        stats = group_stats(joined, ["key", "target", "tilt", "low", "high"], *aggs)
        updated = stats.withColumns(
            {"solved": converged, "tilt": next_tilt, "low": low, "high": high}
        )
        state = materialize(updated, "dual")
        if state.filter("NOT solved").isEmpty():
            return state.select("key", "tilt")
    raise ArithmeticError(f"entropy balancing did not converge in {MAX_STEPS} steps")


def _with_rates(sizes: DataFrame, sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add each document's sampling `rate` and its `priority` (0 to 1) for being rounded up.

    Selecting documents by these priorities is Pareto sampling (Rosén, 1997): the probability of
    rounding up is roughly the fractional part of the rate. Integer rates have a null priority.
    """
    rate = (
        when((col("size") == 0) | (col("target") == 0), 0.0)
        .when(isnull("tilt"), float(mix.max_copies))
        .otherwise(_tilted_rate(mix))
    )
    uniform = (shiftrightunsigned(xxhash64("doc_id", "key", "size"), 12) + 0.5) / 2**52
    fraction = col("rate") % 1
    numerator = uniform * (1 - fraction)
    priority = when(fraction > 0, numerator / (numerator + fraction * (1 - uniform)))
    rates = join_group_stats(sizes, sources, ["key"]).withColumn("rate", rate)
    return rates.withColumn("priority", priority)


def _rounding_cutoffs(rates: DataFrame) -> DataFrame:
    """Find the last priority per source at which rounding up moves it closer to its target.

    Word counts are first aggregated by priority band. Only the band in which a source reaches its
    target is sorted, so no task processes more than a small fraction of a large source.
    """
    n_bands = _BANDS_PER_TASK * shuffle_partitions(rates.sparkSession)
    rates = rates.withColumn(
        "band", coalesce(floor(col("priority") * n_bands), lit(-1))
    )
    bands = group_stats(
        rates,
        ["key", "target", "band"],
        F.sum(floor("rate") * col("size")).alias("certain"),
        F.sum(when(col("band") >= 0, col("size")).otherwise(0)).alias("optional"),
    )
    by_source = Window.partitionBy("key")
    base_words = F.sum("certain").over(by_source)
    extra_words = F.sum("optional").over(by_source)
    # Due to solver tolerance, a target can slightly exceed the total with every rate rounded up.
    shortfall = least(col("target") - base_words, extra_words)
    missing = shortfall - (
        F.sum("optional").over(by_source.orderBy("band")) - col("optional")
    )
    cutoff_bands = bands.withColumn("missing", missing).filter(
        "missing > 0 AND missing <= optional"
    )
    cutoff_bands = cutoff_bands.select("key", "band", "missing", GROUP_ROWS)

    candidates = join_group_stats(rates, cutoff_bands, ["key", "band"], "inner")
    candidates = candidates.groupBy("key", "missing", "priority").agg(
        F.sum("size").alias("words")
    )
    midpoint = F.sum("words").over(by_source.orderBy("priority")) - col("words") / 2
    grouped = candidates.withColumn("helps", midpoint <= col("missing")).groupBy("key")
    return grouped.agg(
        F.max(when(col("helps"), col("priority"))).alias("last_up"),
        F.min(when(~col("helps"), col("priority"))).alias("first_down"),
    )


def _with_copies(sizes: DataFrame, plan: DataFrame, mix: MixConfig) -> DataFrame:
    should_round_up = expr(
        "coalesce(priority <= last_up, priority < first_down, false)"
    )
    copies = (floor("rate") + should_round_up.cast("int")).cast("int")
    return _with_rates(sizes, plan, mix).withColumn("copies", copies)
