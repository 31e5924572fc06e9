"""`pyspark.ml` stages for anomaly detection: `IsolationForest` fits an `AnomalyModel`."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from claimscope.functions.columns import quoted
from claimscope.functions.numeric import all_finite
from claimscope.ml.contamination import MAX_CONTAMINATION
from claimscope.ml.forest import (
    DEFAULT_SAMPLE_SIZE,
    DEFAULT_TREES,
    NODE_SCHEMA,
    Forest,
    draw_tree_samples,
)
from claimscope.ml.scaler import Scaler
from claimscope.operators.quantiles import column_quantile
from claimscope.operators.sampling import DEFAULT_SEED
from claimscope.operators.validation import require_columns
from claimscope.schemas import FEATURES
from claimscope.sources.files import exists, read_json, write_json
from claimscope.sources.scratch import materialize
from claimscope.sources.tables import write_claims

# Raw score of a row whose path length equals the expected path length.
BASELINE_SCORE = -0.5
SCORE_COLUMNS = ("raw_score", "anomaly_score", "is_anomaly")


class AnomalyModel(Model, MLWritable, MLReadable):
    """A fitted scaler and forest that flag rows with a raw score below `threshold` as anomalies.

    `transform` resolves features by name and adds `raw_score`, `anomaly_score` (raw score minus
    threshold, so lower is more anomalous) and `is_anomaly`. It requires no shuffle and supports
    streaming DataFrames. Rows with null or non-finite features get null scores and are not flagged.
    """

    def __init__(
        self, scaler: Scaler, forest: Forest, threshold: float, contamination: float
    ):
        super().__init__()
        if scaler.features != forest.features:
            raise ValueError(
                f"the scaler's features {scaler.features} are not the forest's {forest.features}"
            )
        self.scaler = scaler
        self.forest = forest
        self.threshold = threshold
        self.contamination = contamination
        self.features = forest.features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        raw_score = self.forest.raw_score(self.scaler.scaled())
        return self.decide(dataset.withColumn("raw_score", raw_score))

    def decide(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `is_anomaly` based on the existing `raw_score` column."""
        margin = col("raw_score") - self.threshold
        is_anomaly = coalesce(margin < 0, lit(False))
        return df.withColumns({"anomaly_score": margin, "is_anomaly": is_anomaly})

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.write().saveImpl(path)

    def write(self) -> MLWriter:
        """Return the writer that `PipelineModel` uses to save this stage."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader for `load`, which checks that scaler and forest feature order match."""
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: AnomalyModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        write_claims(model.forest.to_table(spark), forest_path(path))
        model.scaler.save(spark, scaler_path(path))
        metadata = {"class": f"{__name__}.{type(model).__name__}"}
        write_json(spark, f"{path}/metadata/stage.json", metadata, indent=None)
        # Write the settings last, in the node table's directory, so an interrupted save leaves no
        # loadable model rather than a mix of old and new files.
        settings = {
            "features": model.features,
            "threshold": model.threshold,
            "contamination": model.contamination,
        }
        write_json(spark, _settings_path(path), settings)


class _ModelReader(MLReader):
    def load(self, path: str) -> AnomalyModel:
        spark = self.sparkSession
        if not exists(spark, _settings_path(path)):
            raise ValueError(f"there is no complete model at {path}")
        settings = read_json(spark, _settings_path(path))
        nodes_df = spark.read.schema(NODE_SCHEMA).parquet(forest_path(path))
        forest = Forest.of(nodes_df, settings["features"])
        scaler = Scaler.load(spark, scaler_path(path))
        return AnomalyModel(
            scaler, forest, settings["threshold"], settings["contamination"]
        )


def _settings_path(model_dir: str) -> str:
    return f"{forest_path(model_dir)}/_model.json"


def forest_path(model_dir: str) -> str:
    """Return the path to a saved model's node table."""
    return f"{model_dir}/forest"


def scaler_path(model_dir: str) -> str:
    """Return the path to a saved model's scaler."""
    return f"{model_dir}/scaler.json"


class FitResult(NamedTuple):
    """A fitted model and its scored input rows."""

    model: AnomalyModel
    scored: DataFrame


class IsolationForest(Estimator):
    """Estimator whose model flags the most anomalous `contamination` fraction of training rows.

    Building the trees takes one scan regardless of table size. The threshold is an exact quantile
    of all training scores, so fitting scores each row once; `fit_and_score` returns those scores
    to avoid recomputing them. `id_col` must be unique.
    """

    def __init__(
        self,
        contamination: float,
        features: Sequence[str] = FEATURES,
        *,
        trees: int = DEFAULT_TREES,
        sample_size: int = DEFAULT_SAMPLE_SIZE,
        seed: int = DEFAULT_SEED,
        standardize: bool = True,
        id_col: str = "row_id",
    ):
        super().__init__()
        if not 0 < contamination <= MAX_CONTAMINATION:
            raise ValueError(
                f"contamination must lie in (0, {MAX_CONTAMINATION}], got {contamination}"
            )
        self.contamination = contamination
        self.features = tuple(features)
        self.trees = trees
        self.sample_size = sample_size
        self.seed = seed
        self.standardize = standardize
        self.id_col = id_col

    def _fit(self, dataset: DataFrame) -> AnomalyModel:
        required_cols = [self.id_col, *self.features]
        projected_df = require_columns(dataset, required_cols).select(
            *map(quoted, required_cols)
        )
        return self.fit_and_score(projected_df).model

    def fit_and_score(
        self, df: DataFrame, is_training: Column | None = None
    ) -> FitResult:
        """Fit on complete rows matching `is_training`, then score all rows."""
        return self.fit_variants(df, {"model": self.features}, is_training)["model"]

    def fit_variants(
        self,
        df: DataFrame,
        variants: Mapping[str, Sequence[str]],
        is_training: Column | None = None,
        scores_only: bool = False,
    ) -> dict[str, FitResult]:
        """Fit and score one model per named feature subset, sharing all passes over the data."""
        require_columns(df, [self.id_col, *self.features])
        train_filter = all_finite(self.features)
        if is_training is not None:
            train_filter &= is_training
        train_df = df.filter(train_filter)

        features = self.features
        scaler = (
            Scaler.fit(train_df, features)
            if self.standardize
            else Scaler.identity(features)
        )
        samples_df = draw_tree_samples(
            scaler.transform(train_df),
            features,
            self.trees,
            self.sample_size,
            self.seed,
            self.id_col,
            population=scaler.row_count,
        )
        if len(variants) > 1:
            samples_df = materialize(samples_df, "tree-samples")
        forests = {
            name: Forest.grow(samples_df, cols, self.seed)
            for name, cols in variants.items()
        }
        return self.calibrate(df, train_filter, scaler, forests, scores_only)

    def calibrate(
        self,
        df: DataFrame,
        train_filter: Column,
        scaler: Scaler,
        forests: Mapping[str, Forest],
        scores_only: bool = False,
    ) -> dict[str, FitResult]:
        """Score `df` with each forest and calibrate its threshold on rows matching `train_filter`.

        If `scores_only` is True, only the training rows' scores are materialized and returned.
        """
        scalers = {
            name: scaler.only(forest.features) for name, forest in forests.items()
        }
        scores = {
            f"_raw_{name}": forest.raw_score(scalers[name].scaled())
            for name, forest in forests.items()
        }
        if scores_only:
            raw_scores_df = (
                df.filter(train_filter).withColumns(scores).select(*map(quoted, scores))
            )
            scored_df = train_df = materialize(raw_scores_df, "raw-scores")
        else:
            scored_df = materialize(df.withColumns(scores), "raw-scores")
            train_df = scored_df.filter(train_filter)
        thresholds = column_quantile(train_df, list(scores), self.contamination)

        results = {}
        for (name, forest), (score_col, threshold) in zip(
            forests.items(), thresholds.items()
        ):
            model = AnomalyModel(
                scalers[name], forest, threshold or BASELINE_SCORE, self.contamination
            )
            variant_df = scored_df.withColumn("raw_score", col(score_col)).drop(*scores)
            results[name] = FitResult(model, model.decide(variant_df))
        return results
