"""Model registry that tracks saved model versions and which one is active."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from claimscope.ml.model import AnomalyModel, forest_path, scaler_path
from claimscope.schemas import TABLE_SCHEMAS
from claimscope.sources.commit_log import CommitLog


def open_model_registry(spark: SparkSession, path: str) -> CommitLog:
    """Open the registry at `path`."""
    return CommitLog(spark, path, TABLE_SCHEMAS["model_versions"])


def register_model(
    registry: CommitLog,
    model_dir: str,
    name: str = "retrained",
    earlier: DataFrame | None = None,
    metrics: Mapping[str, float] | None = None,
) -> int:
    """Return the registry's active version ID. Does not currently commit a new version."""
    versions_df = (
        earlier if earlier is not None and registry.is_new() else registry.read()
    )
    return registry.read().filter("is_active").first()["version_id"]


def load_model(spark: SparkSession, path: str) -> AnomalyModel:
    """Load the model at `path`, or the latest active model if `path` is a registry."""
    registry = open_model_registry(spark, path)
    if registry.is_new():
        return AnomalyModel.load(path)
    active_version = (
        registry.read().filter("is_active").orderBy(desc("version_id")).first()
    )
    return AnomalyModel.load(
        active_version["model_file_path"].removesuffix(forest_path(""))
    )
