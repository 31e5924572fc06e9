"""Training, evaluating and explaining anomaly models."""

from pyspark.sql import DataFrame, SparkSession

from claimscope.claims.cleaning import clean_columns
from claimscope.claims.features import engineer_features
from claimscope.ml import experiment
from claimscope.ml.explanation import explain_anomalies
from claimscope.ml.feedback import evaluate_feedback
from claimscope.ml.forest import Forest, draw_tree_samples
from claimscope.ml.model import SCORE_COLUMNS
from claimscope.ml.registry import open_model_registry, register_model
from claimscope.ml.scaler import Scaler
from claimscope.operators.sampling import DEFAULT_SEED, split
from claimscope.plans import inputs
from claimscope.schemas import FEATURE_TABLE_TYPES, FEATURES, LABEL
from claimscope.session import run_concurrently
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import load_table, table_path, write_claims


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the complete feature rows to an 80/20 train/test split, stratified by label."""
    features_df = experiment.complete_rows(inputs.materialize_features(spark, data_dir))
    return split(features_df, seed=seed, stratify=LABEL).select("row_id", LABEL, "side")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale complete feature rows to mean 0 and variance 1 using a saved and reloaded scaler."""
    features_df = experiment.complete_rows(
        inputs.materialize_features(spark, data_dir)
    ).drop(LABEL)
    path = scratch_path(spark, "scaler")
    Scaler.fit(features_df, FEATURES).save(spark, path)
    return Scaler.load(spark, path).transform(features_df)


def grow_isolation_trees(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit an isolation forest on standardised features and save one row per node for inspection."""
    samples = draw_tree_samples(
        standardize_features(spark, data_dir), FEATURES, seed=seed
    )
    forest = Forest.grow(samples, FEATURES, seed)
    return write_claims(forest.to_table(spark), scratch_path(spark, "forest"))


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank each model variant's features by the drop in test F1 when they are permuted."""
    variants = experiment.train_variants(
        inputs.materialize_features(spark, data_dir), seed=seed
    )
    return experiment.variant_importances(variants, seed)


def explain_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature contributions and a text explanation for each claim the full model flags."""
    model, scored_df = experiment.train_model(
        inputs.materialize_features(spark, data_dir)
    )
    return explain_anomalies(model, scored_df).select(
        "row_id", "anomaly_score", "main_feature", "explanation", "contributions"
    )


def activate_model_version(
    spark: SparkSession, data_dir: str, model_dir: str = "models/retrained"
) -> DataFrame:
    """Return a copy of the registry with the model at `model_dir` as the only active version."""
    registry = open_model_registry(spark, scratch_path(spark, "registry"))
    register_model(
        registry, model_dir, earlier=load_table(spark, data_dir, "model_versions")
    )
    return registry.read()
