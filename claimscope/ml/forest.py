"""Isolation forest stored as a small node table, trained on Spark and scored with Arrow UDFs."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    row_number,
    sequence,
)

from claimscope.functions.columns import quoted
from claimscope.ml import trees
from claimscope.operators.sampling import (
    DEFAULT_SEED,
    sampling_hash,
    oversampling_fraction,
    uniform,
)

# Pickle by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(trees)

NODE_SCHEMA = "tree_no int, node_no int, depth int, row_count bigint, feature string, threshold double"

DEFAULT_TREES = 200
DEFAULT_SAMPLE_SIZE = 256

# The node count is less than twice the total number of sampled rows, regardless of input size.
# This limit keeps the forest small enough to hold in memory and send to every task.
MAX_SAMPLE_ROWS = 1_000_000


def draw_tree_samples(
    df: DataFrame,
    features: Sequence[str],
    tree_count: int = DEFAULT_TREES,
    sample_size: int = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
    id_col: str = "row_id",
    population: int | None = None,
) -> DataFrame:
    """Sample uniformly without replacement for each tree, returning (tree_no, features...).

    A single scan selects each (row, tree) pair with the same small probability, then each tree
    keeps `sample_size` of its few hundred candidates. `population` is the input row count and is
    computed if omitted.
    """
    if min(tree_count, sample_size) < 1 or tree_count * sample_size > MAX_SAMPLE_ROWS:
        raise ValueError(
            f"trees times sample size must lie between 1 and {MAX_SAMPLE_ROWS}"
        )
    fraction = oversampling_fraction(
        sample_size, df.count() if population is None else population
    )
    # The number of trees skipped before a row is first selected follows a geometric distribution.
    # Sampling it directly filters out most rows of a large table with just one hash per row.
    skipped_trees = lit(0)
    if fraction < 1:
        skipped_trees = floor(
            log1p(-uniform(seed, "first-tree", id_col)) / math.log1p(-fraction)
        )
    first_tree = (skipped_trees + 1).cast("int")
    tree_no = F.col("tree_no")
    candidate_trees = posexplode(sequence(first_tree, lit(tree_count)))
    window = Window.partitionBy(tree_no).orderBy(
        sampling_hash(seed, "seat", tree_no, id_col), id_col
    )
    return (
        df.filter(skipped_trees < tree_count)
        .select("*", candidate_trees.alias("_later", "tree_no"))
        .filter(
            (F.col("_later") == 0)
            | (uniform(seed, "later-tree", tree_no, id_col) < fraction)
        )
        .withColumn("_seat", row_number().over(window))
        .filter(F.col("_seat") <= sample_size)
        .selectExpr(
            "tree_no",
            *(f"double({quoted(name)}) AS {quoted(name)}" for name in features),
        )
    )


@dataclass(frozen=True)
class Forest:
    """An ensemble of isolation trees. `nodes` follows `NODE_SCHEMA`, sorted by tree and node."""

    features: tuple[str, ...]
    nodes: pa.Table

    @classmethod
    def grow(
        cls, samples_df: DataFrame, features: Sequence[str], seed: int
    ) -> "Forest":
        """Train one tree per `tree_no` in the output of `draw_tree_samples`, in parallel."""
        features = tuple(features)

        def fit_tree(key: tuple[pa.Scalar, ...], sample: pa.Table) -> pa.Table:
            tree_no = key[0].as_py()
            matrix = np.column_stack([sample[name].to_numpy() for name in features])
            tree_nodes = trees.grow_tree(matrix, np.random.default_rng([seed, tree_no]))
            node_no, depth, row_count, feature, threshold = zip(*tree_nodes)
            return pa.table(
                {
                    "tree_no": pa.repeat(key[0], len(node_no)),
                    "node_no": pa.array(node_no, pa.int32()),
                    "depth": pa.array(depth, pa.int32()),
                    "row_count": pa.array(row_count, pa.int64()),
                    "feature": pa.array(features).take(pa.array(feature, pa.int32())),
                    "threshold": pa.array(threshold, pa.float64()),
                }
            )

        return cls.of(
            samples_df.groupBy("tree_no").applyInArrow(fit_tree, NODE_SCHEMA), features
        )

    @classmethod
    def of(cls, nodes_df: DataFrame, features: Sequence[str]) -> "Forest":
        """Collect a node table to the driver, raising if it splits on unknown features."""
        table = nodes_df.toArrow().sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        )
        if unknown := set(table["feature"].unique().drop_null().to_pylist()) - set(
            features
        ):
            raise ValueError(
                f"the forest splits on unknown features: {sorted(unknown)}"
            )
        return cls(tuple(features), table)

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self.nodes["tree_no"].unique())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a single-partition DataFrame."""
        return spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1)

    def raw_score(self, values: Sequence[Column]) -> Column:
        """Return a score between -1 and 0, or null if any feature value is null or non-finite.

        A forest trained on an empty dataset scores every row as normal.
        """

        def score_batch(index: trees.LeafIndex, columns: list[np.ndarray]) -> pa.Array:
            return pa.array(index.raw_scores(columns))

        return self._apply(values, "double", score_batch)

    def swapped_scores(self, vectors: Sequence[Sequence[Column]]) -> Column:
        """Return an array of raw scores for the first vector, then its single-feature swaps.

        For each feature, the value is replaced with that of each remaining vector in turn.
        """
        nodes = self._arrays()
        shape = (len(vectors), len(self.features))

        def score_swaps(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            index = None
            for batch in batches:
                index = index or trees.LeafIndex(nodes, shape[1])
                arrays = batch if isinstance(batch, tuple) else (batch,)
                inputs = np.column_stack(
                    [array.to_numpy(zero_copy_only=False) for array in arrays]
                )
                inputs = inputs.reshape(len(inputs), *shape)
                invalid = (~np.isfinite(inputs)).astype(np.int32)
                base_invalid = invalid[:, 0].sum(axis=1, keepdims=True)
                swap_invalid = (
                    base_invalid - invalid[:, :1, i] + invalid[:, 1:, i]
                    for i in range(shape[1])
                )
                scores = index.swapped_scores(inputs)
                flat = pa.array(
                    scores.ravel(),
                    mask=np.hstack([base_invalid, *swap_invalid]).ravel() > 0,
                )
                yield pa.ListArray.from_arrays(
                    range(0, len(flat) + 1, scores.shape[1]), flat
                )

        values = (value for vector in vectors for value in vector)
        # Mark as nondeterministic, or Spark evaluates the UDF a second time to filter out empty
        # arrays before exploding them.
        return arrow_udf(score_swaps, "array<double>").asNondeterministic()(*values)

    def contributions(self, values: Sequence[Column]) -> Column:
        """Return an array of per-feature contributions that sums to 1 + log2(-raw score)."""

        def compute_contributions(
            index: trees.LeafIndex, columns: list[np.ndarray]
        ) -> pa.Array:
            flat = pa.array(index.contributions(columns).ravel())
            return pa.ListArray.from_arrays(range(0, len(flat) + 1, len(columns)), flat)

        return self._apply(values, "array<double>", compute_contributions)

    def isolation_by_tree(
        self, df: DataFrame, values: Sequence[Column]
    ) -> dict[int, float]:
        """Return each tree's mean reduction from the expected path length over complete rows."""
        nodes, feature_count = self._arrays(), len(values)

        def sum_path_reductions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = trees.LeafIndex(nodes, feature_count)
            for batch in batches:
                columns = np.stack(
                    [col.to_numpy(zero_copy_only=False) for col in batch.columns]
                )
                columns = columns[:, np.isfinite(columns).all(axis=0)]
                totals = index.saved_by_tree(list(columns))
                tree_ids = np.arange(len(totals))
                counts = np.full(len(totals), columns.shape[1])
                yield pa.record_batch({"tree": tree_ids, "saved": totals, "n": counts})

        scaled_df = df.select(*values).toDF(
            *(f"value_{i}" for i in range(feature_count))
        )
        sums_df = scaled_df.mapInArrow(
            sum_path_reductions, "tree bigint, saved bigint, n bigint"
        )
        mean = expr("sum(saved) / greatest(sum(n), 1)")
        return dict(sums_df.groupBy("tree").agg(mean).collect())

    def only(self, tree_numbers: Sequence[int]) -> "Forest":
        """Return a forest containing only the given trees."""
        mask = pc.is_in(self.nodes["tree_no"], pa.array(tree_numbers, pa.int32()))
        return Forest(self.features, self.nodes.filter(mask))

    def _apply(
        self, values: Sequence[Column], sql_type: str, evaluate: Callable
    ) -> Column:
        """Run `evaluate` on Arrow batches, with the leaf index built once per task."""
        if len(values) != len(self.features):
            raise ValueError(
                f"the forest takes {len(self.features)} features, got {len(values)}"
            )
        nodes, feature_count = self._arrays(), len(values)

        def isolation_forest(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            index = None
            for batch in batches:
                index = index or trees.LeafIndex(nodes, feature_count)
                arrays = batch if isinstance(batch, tuple) else (batch,)
                columns = np.stack(
                    [array.to_numpy(zero_copy_only=False) for array in arrays]
                )
                valid = np.isfinite(columns).all(axis=0)
                # Reuse results for consecutive duplicate rows, which are common in permuted data.
                changed = valid & np.insert(
                    (columns[:, 1:] != columns[:, :-1]).any(axis=0), 0, True
                )
                results = evaluate(index, [column[changed] for column in columns])
                yield results.take(pa.array(np.cumsum(changed) - 1, mask=~valid))

        return arrow_udf(isolation_forest, sql_type)(*values)

    def _arrays(self) -> trees.Nodes:
        if self.nodes.num_rows == 0:
            return trees.Nodes(*np.array([[1], [1], [0], [0], [trees.LEAF], [0]]))
        feature = pc.index_in(self.nodes["feature"], pa.array(self.features)).fill_null(
            trees.LEAF
        )
        columns = {name: self.nodes[name] for name in trees.Nodes._fields} | {
            "feature": feature
        }
        return trees.Nodes(
            **{name: column.to_numpy() for name, column in columns.items()}
        )
