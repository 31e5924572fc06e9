"""End-to-end audit pipeline, from raw export to a risk level per paid claim, resumable by stage."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession

from claimscope.claims.cleaning import clean_claims
from claimscope.claims.features import CLAIM, INPUT_COLUMNS, MEMBER, engineer_features
from claimscope.claims.pseudonyms import Pseudonyms
from claimscope.detection.events import paid_claims_to_events
from claimscope.detection.flags import compute_risk_level
from claimscope.detection.rules import apply_rules
from claimscope.jobs import JobResult
from claimscope.jobs.intake import read_export
from claimscope.jobs.training import read_features
from claimscope.ml.experiment import fit_model
from claimscope.ml.forest import DEFAULT_TREES
from claimscope.ml.model import AnomalyModel
from claimscope.operators.sampling import DEFAULT_SEED
from claimscope.schemas import SIGNAL_FEATURES
from claimscope.sources.commit_log import committed_folders
from claimscope.sources.csv_records import list_files
from claimscope.sources.files import exists, read_json, write_json
from claimscope.sources.scratch import scratch_scope
from claimscope.sources.tables import read_claims, write_claims

# Columns of the cleaned claims that downstream stages need.
PASSTHROUGH_COLUMNS = (
    "row_id",
    CLAIM,
    MEMBER,
    *INPUT_COLUMNS,
    "claim_audit_date",
    "is_suspicious",
    *SIGNAL_FEATURES,
)


def _fingerprint(spark: SparkSession, source: str) -> str:
    """Hash the paths, sizes and modification times of a table's files."""
    files_df = list_files(spark, committed_folders(spark, source) or source)
    return files_df.selectExpr(
        "string(sum(CAST(xxhash64(*) AS decimal(38,0))))"
    ).first()[0]


class StagedAudit:
    """A four-stage pipeline in one folder, where each stage reads persisted upstream output.

    A stage is complete when its completion marker references the current run ID of the previous
    stage. The marker is cleared before the stage writes and set afterwards, so partial output is
    never read, and rerunning a stage invalidates all downstream stages. The first stage's marker
    holds a fingerprint of the source files, so a change to the source triggers a full rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str,
        trees: int = DEFAULT_TREES,
        seed: int = DEFAULT_SEED,
        pseudonyms: Pseudonyms = Pseudonyms(),
    ):
        self.spark = spark
        self.source = source
        self.folder = output_dir
        self.pseudonyms = pseudonyms
        # Fingerprint before reading, so a file that arrives mid-run triggers a rerun next time.
        self.source_state = {
            "files": _fingerprint(spark, source),
            **pseudonyms.settings(),
        }
        self.model_settings = {"trees": trees, "seed": seed}
        self.stages: dict[str, Callable[[str], None]] = {
            "cleaned": self._clean,
            "features": self._build_features,
            "model": self._train,
            "scored": self._score,
        }

    def path(self, stage: str) -> str:
        """Return the output path of a stage."""
        return f"{self.folder}/{stage}"

    def is_finished(self, stage: str) -> bool:
        """Return whether this stage and all upstream stages completed on their current inputs."""
        previous_stage = self._stage_before(stage)
        if previous_stage and not self.is_finished(previous_stage):
            return False
        return self._receipt(stage).get("input") == self._input_of(stage)

    def run_stage(self, stage: str) -> None:
        """Run one stage, even if it is already complete. All upstream stages must be complete."""
        previous_stage = self._stage_before(stage)
        if previous_stage and not self.is_finished(previous_stage):
            raise RuntimeError(
                f"stage {stage!r} needs stage {previous_stage!r} to be finished"
            )
        write_json(self.spark, self._receipt_path(stage), {})
        with scratch_scope(self.spark):
            self.stages[stage](self.path(stage))
        completion_marker = {"run": uuid4().hex, "input": self._input_of(stage)}
        write_json(self.spark, self._receipt_path(stage), completion_marker)

    def run(self) -> list[str]:
        """Run all pending stages and return their names."""
        pending_stages = [stage for stage in self.stages if not self.is_finished(stage)]
        for stage in pending_stages:
            self.run_stage(stage)
        return pending_stages

    def _stage_before(self, stage: str) -> str | None:
        if stage not in self.stages:
            raise ValueError(
                f"stage must be one of {', '.join(self.stages)}, got {stage!r}"
            )
        return dict(zip(self.stages, [None, *self.stages]))[stage]

    def _input_of(self, stage: str) -> dict:
        previous_stage = self._stage_before(stage)
        lineage = {
            "from": (
                self._receipt(previous_stage).get("run")
                if previous_stage
                else self.source_state
            )
        }
        return {**lineage, **self.model_settings} if stage == "model" else lineage

    def _receipt_path(self, stage: str) -> str:
        return f"{self.folder}/_receipts/{stage}.json"

    def _receipt(self, stage: str) -> dict:
        path = self._receipt_path(stage)
        try:
            return read_json(self.spark, path) if exists(self.spark, path) else {}
        except ValueError:
            # An interrupted run left a partially written completion marker.
            return {}

    def _clean(self, output: str) -> None:
        raw_df = read_export(self.spark, self.source)
        write_claims(clean_claims(raw_df, hasher=self.pseudonyms), output)
        self.pseudonyms.save(self.spark, output)

    def _build_features(self, output: str) -> None:
        cleaned_df = read_claims(
            self.spark, self.path("cleaned"), columns=PASSTHROUGH_COLUMNS
        )
        write_claims(engineer_features(cleaned_df), output)

    def _train(self, output: str) -> None:
        features_df = read_features(self.spark, self.path("features"))
        fit_model(features_df, **self.model_settings).save(output)

    def _score(self, output: str) -> None:
        model = AnomalyModel.load(self.path("model"))
        claims_df = read_claims(self.spark, self.path("features"))
        risk_level = compute_risk_level(
            "is_rule_flagged", "is_anomaly", "anomaly_score"
        )
        scored_df = apply_rules(
            paid_claims_to_events(model.transform(claims_df))
        ).select(
            "row_id",
            CLAIM,
            "provider_name",
            "is_suspicious",
            "rule_names",
            "anomaly_score",
            "is_anomaly",
            risk_level.alias("risk_level"),
        )
        write_claims(scored_df, output)


def audit(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    only_stage: str | None = None,
    trees: int = DEFAULT_TREES,
    seed: int = DEFAULT_SEED,
    hash_length: int = 12,
    salt_variable: str | None = None,
) -> JobResult:
    """Clean, build features, train and score into `output`, skipping completed stages.

    `only_stage` reruns a single stage: 'cleaned', 'features', 'model' or 'scored'.
    """
    pipeline = StagedAudit(
        spark, source, output, trees, seed, Pseudonyms(hash_length, salt_variable)
    )
    if only_stage:
        pipeline.run_stage(only_stage)
    executed_stages = [only_stage] if only_stage else pipeline.run()
    scored_df = (
        spark.read.parquet(pipeline.path("scored"))
        if pipeline.is_finished("scored")
        else None
    )
    return JobResult(scored_df, {"ran": executed_stages, "output": output})
