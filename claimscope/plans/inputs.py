"""Intermediate tables and saved artifacts used as inputs to the named queries."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimscope.claims.cleaning import clean_columns, prepare_claims
from claimscope.claims.features import CLAIM, INPUT_COLUMNS, MEMBER, ClaimHistory
from claimscope.claims.profiles import Profiles
from claimscope.ml.experiment import fit_model
from claimscope.operators.quantiles import group_medians
from claimscope.schemas import FEATURE_TABLE_TYPES, SIGNAL_FEATURES
from claimscope.session import run_concurrently
from claimscope.sources.scratch import materialize, scratch_path
from claimscope.sources.tables import load_table, write_claims

# Cleaned claim columns required for feature engineering.
FEATURE_INPUTS = (
    "row_id",
    CLAIM,
    MEMBER,
    *INPUT_COLUMNS,
    "is_suspicious",
    *SIGNAL_FEATURES,
)


def raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the paid-claims export with its fields as unparsed strings."""
    return load_table(spark, data_dir, "raw_claims")


def parsed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full export, anonymised and typed. Spark prunes columns a query does not use."""
    return prepare_claims(raw_export(spark, data_dir))


def cleaned_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialise the given columns of the cleaned claims for repeated scans."""
    return materialize(clean_columns(raw_export(spark, data_dir), columns), "cleaned")


def invoice_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median invoice amount per benefit from the cleaned claims."""
    paid_claims = cleaned_columns(spark, data_dir, "benefit_code", "invoice_amount")
    return group_medians(
        paid_claims, "invoice_amount", "benefit_code", "median_invoice"
    )


def claim_history(spark: SparkSession, data_dir: str) -> ClaimHistory:
    """Build a `ClaimHistory` from the cleaned claims."""
    return ClaimHistory.of(cleaned_columns(spark, data_dir, *FEATURE_INPUTS))


def feature_rows(history: ClaimHistory) -> DataFrame:
    """Select each claim's ID, features and label without materialising them."""
    return history.features().select(*FEATURE_TABLE_TYPES)


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the `feature_rows` of the cleaned claims."""
    return materialize(feature_rows(claim_history(spark, data_dir)), "features")


def save_scratch_table(df: DataFrame, name: str) -> str:
    """Write `df` to scratch space and return the path for a job to read."""
    path = scratch_path(df.sparkSession, name)
    write_claims(df, path)
    return path


def save_feature_table(spark: SparkSession, data_dir: str) -> str:
    """Write the feature table for the cleaned claims and return its path."""
    return save_scratch_table(feature_rows(claim_history(spark, data_dir)), "features")


def train_and_save_model(features_df: DataFrame) -> str:
    """Train the full model on materialised features, save it and return its directory."""
    model_dir = scratch_path(features_df.sparkSession, "model")
    fit_model(features_df).save(model_dir)
    return model_dir


def save_history_profiles(history: ClaimHistory) -> str:
    """Save the profiles built from `history` and return their directory."""
    profiles_dir = scratch_path(history.claims.sparkSession, "profiles")
    Profiles.of(history).save(profiles_dir)
    return profiles_dir


class ArtifactPaths(NamedTuple):
    """Paths to the saved scoring artifacts."""

    features: str
    model_dir: str
    profiles_dir: str


def build_scoring_artifacts(spark: SparkSession, data_dir: str) -> ArtifactPaths:
    """Build and save the features, full model and profiles, cleaning the export only once."""
    history = claim_history(spark, data_dir)
    features_path = scratch_path(spark, "features")
    model_dir, profiles_dir = run_concurrently(
        spark,
        lambda: train_and_save_model(
            write_claims(feature_rows(history), features_path)
        ),
        lambda: save_history_profiles(history),
    )
    return ArtifactPaths(features_path, model_dir, profiles_dir)
