"""Risk levels, and the flag store that holds the current assessment of every claim."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nvl2, when

from claimscope.claims.profiles import Profiles
from claimscope.detection.events import Lookups, get_latest_saves, to_claim_events
from claimscope.detection.rules import RuleTable, apply_rules
from claimscope.detection.serving import require_servable, score_claims
from claimscope.functions.columns import ColumnOrName, as_column
from claimscope.ml.model import AnomalyModel
from claimscope.ml.registry import load_model
from claimscope.schemas import TABLE_SCHEMAS
from claimscope.sources.commit_log import COMMIT_NO, CommitLog
from claimscope.sources.scratch import pin
from claimscope.sources.tables import load_table

# Claims scoring below this are sent for review even if neither the rules nor the model flag them.
MEDIUM_RISK_SCORE_THRESHOLD = -0.1
REVIEW_RISK_LEVELS = ("HIGH", "MEDIUM")

# The flag columns plus metadata: the source save (null if migrated from a previous store),
# whether `created_at` was migrated, the claim version that was scored, and the ids of the
# fired rules if they came from a rule table.
STORE_SCHEMA = f"""{TABLE_SCHEMAS["fraud_flags"]}, save_id bigint, is_inherited boolean,
    score_version struct<at:timestamp,inherited:boolean,save_id:bigint>, rule_ids array<bigint>"""
NULL_RULE_IDS_EXPR = "CAST(NULL AS array<bigint>) AS rule_ids"

# Sort key for a claim's assessments. On equal timestamps, a migrated flag supersedes a save.
VERSION_EXPR = "struct(updated_at AS at, save_id IS NULL AS inherited, save_id)"


def compute_risk_level(
    is_rule_flagged: ColumnOrName, is_anomaly: ColumnOrName, anomaly_score: ColumnOrName
) -> Column:
    """Return 'HIGH' if rules and model both flag, 'MEDIUM' for either or a very low score, else 'LOW'."""
    rule_flag = as_column(is_rule_flagged)
    model_flag = as_column(is_anomaly)
    needs_review = (
        rule_flag
        | model_flag
        | (as_column(anomaly_score) < MEDIUM_RISK_SCORE_THRESHOLD)
    )
    return (
        when(rule_flag & model_flag, "HIGH")
        .when(needs_review, "MEDIUM")
        .otherwise("LOW")
    )


@dataclass(frozen=True)
class Assessor:
    """Converts claim saves to flag updates using the rules and, optionally, an anomaly model.

    If `rule_table` is set, its rules replace the built-in ones.
    """

    lookups: Lookups
    model: AnomalyModel | None = None
    profiles: Profiles | None = None
    rule_table: RuleTable | None = None

    def __post_init__(self):
        if (self.model is None) != (self.profiles is None):
            raise ValueError("scoring needs both a model and profiles")
        if self.model is not None:
            require_servable(self.model)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        model_dir: str | None = None,
        profiles_dir: str | None = None,
        use_configured_rules: bool = False,
    ) -> "Assessor":
        """Load the lookup tables from `data_dir` and, optionally, a saved model and profiles.

        `use_configured_rules` takes a snapshot of the directory's current `rule_configs`.
        """
        profiles = Profiles.load(spark, profiles_dir) if profiles_dir else None
        rule_table = None
        if use_configured_rules:
            if profiles is None:
                raise ValueError(
                    "configured rules need the benchmarks of saved profiles"
                )
            configs = pin(load_table(spark, data_dir, "rule_configs"), "rules")
            rule_table = RuleTable(configs, profiles.benefits)
        return cls(
            Lookups.load(spark, data_dir, codes_only=model_dir is None),
            load_model(spark, model_dir) if model_dir else None,
            None if use_configured_rules and not model_dir else profiles,
            rule_table,
        )

    def assess(self, saves: DataFrame, *keep: str) -> DataFrame:
        """Return one `STORE_SCHEMA` row per save, passing through the `keep` columns.

        With the built-in rules, `saves` may be a stream. A rule table requires deduplicated saves.
        """
        if self.model is None:
            score_defaults = {
                "anomaly_score": lit(None).cast("double"),
                "is_anomaly": lit(False),
            }
            events = to_claim_events(saves, self.lookups).withColumns(score_defaults)
        else:
            events = to_claim_events(saves, self.lookups, self.profiles.pseudonyms)
            events = score_claims(events, self.model, self.profiles)
        if self.rule_table is None:
            evaluated_events = apply_rules(events).selectExpr("*", NULL_RULE_IDS_EXPR)
        else:
            evaluated_events = self.rule_table.apply(events)
        created_at_col = (
            "first_saved_at" if "first_saved_at" in saves.columns else "saved_at"
        )
        risk_level = compute_risk_level(
            "is_rule_flagged", "is_anomaly", "anomaly_score"
        )
        flags = evaluated_events.select(
            "claim_id",
            "is_rule_flagged",
            "rule_flag_reasons",
            "rule_ids",
            "anomaly_score",
            col("is_anomaly").alias("is_ml_anomaly"),
            risk_level.alias("overall_risk_level"),
            col(created_at_col).alias("created_at"),
            col("saved_at").alias("updated_at"),
            "save_id",
            lit(False).alias("is_inherited"),
            *keep,
        )
        return flags.withColumn(
            "score_version", expr(f"nvl2(anomaly_score, {VERSION_EXPR}, NULL)")
        )

    def assess_latest(self, saves: DataFrame) -> DataFrame:
        """Return one flag update per claim, assessing only its latest save."""
        return self.assess(get_latest_saves(saves))


def migrate_flags(flags: DataFrame) -> DataFrame:
    """Convert flags from a previous store to `STORE_SCHEMA`."""
    migrated = flags.selectExpr(
        "*", "bigint(NULL) AS save_id", "true AS is_inherited", NULL_RULE_IDS_EXPR
    )
    return migrated.withColumn("score_version", expr(VERSION_EXPR))


def fold_flags(rows: DataFrame, *keep: str) -> DataFrame:
    """Merge `STORE_SCHEMA` rows into one per claim, with the `keep` columns of its latest save.

    Rule results come from the latest version, the score from the latest scored version, and
    `created_at` from a migrated flag or else the earliest save. Only min/max aggregates are used, so
    the merge is idempotent, independent of row order and batching, and allows partial aggregation.
    """
    commit_order = COMMIT_NO if COMMIT_NO in rows.columns else "0"
    verdict_struct = """struct(
        is_rule_flagged, rule_flag_reasons, rule_ids, overall_risk_level, updated_at, save_id)"""
    score_struct = "struct(anomaly_score, is_ml_anomaly, score_version)"
    migrated_created_at = "min(created_at) FILTER (WHERE is_inherited)"
    merged = (
        rows.groupBy("claim_id")
        .agg(
            expr(
                f"max_by({verdict_struct}, struct({VERSION_EXPR}, {commit_order})) AS verdict"
            ),
            expr(
                f"max_by({score_struct}, struct(score_version, {commit_order})) AS score"
            ),
            expr(f"coalesce({migrated_created_at}, min(created_at)) AS created_at"),
            expr("bool_or(is_inherited) AS is_inherited"),
            *(
                expr(f"max_by({name}, nvl2(save_id, {VERSION_EXPR}, NULL)) AS {name}")
                for name in keep
            ),
        )
        .select("claim_id", "verdict.*", "score.*", "created_at", "is_inherited", *keep)
    )
    risk_level = compute_risk_level("is_rule_flagged", "is_ml_anomaly", "anomaly_score")
    return merged.withColumn(
        "overall_risk_level", nvl2("save_id", risk_level, "overall_risk_level")
    )


def upsert_flags(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into flags without writing anything. Extra columns in `updates` are preserved."""
    extra_cols = [name for name in updates.columns if name not in current.columns]
    return fold_flags(
        current.unionByName(updates, allowMissingColumns=True), *extra_cols
    )


def open_flag_store(
    spark: SparkSession, path: str, earlier: DataFrame | None = None
) -> CommitLog:
    """Open the flag store at `path`, initializing it from the `earlier` flags if it is new."""
    store = CommitLog(spark, path, STORE_SCHEMA, fold_flags, key="claim_id")
    if store.is_new():
        if earlier is None:
            raise ValueError(f"there is no flag store at {path}")
        store.replace(migrate_flags(earlier))
    return store


def summarize_flags(flags: DataFrame, with_rule_ids: bool = False) -> DataFrame:
    """Drop the store's internal metadata columns and replace full reasons with rule names."""
    return flags.selectExpr(
        "claim_id",
        "save_id",
        "is_rule_flagged",
        *(["rule_ids"] if with_rule_ids else []),
        "rule_flag_reasons.name AS rule_names",
        "anomaly_score",
        "is_ml_anomaly",
        "overall_risk_level",
        "created_at",
        "updated_at",
    )
