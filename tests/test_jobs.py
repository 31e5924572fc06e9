"""End-to-end job tests covering CLI invocation, reruns and failure recovery."""

import json

import pytest
from support import assert_same_rows, column, connect_duckdb, records

from claimscope import cli
from claimscope.detection.flags import Assessor, open_flag_store
from claimscope.jobs import flagging
from claimscope.jobs.audit import StagedAudit, audit
from claimscope.ml.experiment import VARIANTS, train_model
from claimscope.ml.registry import load_model, open_model_registry
from claimscope.plans import inputs
from claimscope.plans.cross_check import build_statement
from claimscope.schemas import CORE_FEATURES
from claimscope.sources.tables import load_table, table_path


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command, asserts success and returns its parsed report."""

    def run(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return json.loads(capsys.readouterr().out)

    return run


def test_csv_pipeline_from_raw_export_to_active_model(
    spark, command, small_dir, tmp_path
):
    cleaned_dir = tmp_path / "cleaned"
    features_dir = tmp_path / "out/features"
    models_dir = tmp_path / "models"
    command(
        "clean",
        table_path(small_dir, "raw_claims"),
        cleaned_dir,
        "--file-format",
        "csv",
    )
    command(
        "build-features",
        cleaned_dir,
        tmp_path / "out",
        "--file-format",
        "csv",
        "--allow-incomplete",
    )
    variant_metrics = command(
        "compare-variants", features_dir, models_dir, "--trees", 50
    )["variants"]

    report = json.loads((models_dir / "report.json").read_text())
    for row in variant_metrics:
        variant_report = report[row["variant"]]
        assert variant_report["confusion_matrix"] == [
            [row["tn"], row["fp"]],
            [row["fn"], row["tp"]],
        ]
        assert set(variant_report["permutation_importance"]) == set(
            VARIANTS[row["variant"]]
        )
    assert command("check-model", features_dir, models_dir / "full")["probes"][0][
        "passed"
    ]

    activate_report = command(
        "activate", models_dir / "full", tmp_path / "store/registry"
    )
    retrain_report = command(
        "retrain", features_dir, small_dir, tmp_path / "store", "--trees", 10
    )
    registry = open_model_registry(spark, str(tmp_path / "store/registry"))
    assert (activate_report["version_id"], retrain_report["version_id"]) == (1, 2)
    assert column(registry.read(), "is_active", "version_id") == [False, True]
    assert load_model(spark, registry.path).features == CORE_FEATURES

    command("build-profiles", cleaned_dir, tmp_path / "profiles")
    scoring_args = [
        "--model-dir",
        registry.path,
        "--profiles-dir",
        tmp_path / "profiles",
    ]
    command("flag-saves", small_dir, tmp_path / "flags", *scoring_args)
    updated_flags_df = (
        open_flag_store(spark, str(tmp_path / "flags"))
        .read()
        .filter("save_id IS NOT NULL")
    )
    assert None not in column(updated_flags_df, "anomaly_score")


def test_review_commands_work_with_streaming_flag_store(
    spark, command, small_dir, tmp_path
):
    input_dir, store_dir, log_dir = (
        tmp_path / name for name in ("inbox", "store", "log")
    )
    load_table(spark, small_dir, "claim_saves").repartition(2).write.parquet(
        str(input_dir)
    )
    command("stream-flags", input_dir, small_dir, store_dir, "--max-files", 1)

    command(
        "queue", store_dir, tmp_path / "page", "--risk-level", "MEDIUM", "--first", 5
    )
    page = records(spark.read.parquet(str(tmp_path / "page")))
    existing_claim_ids = column(load_table(spark, small_dir, "fraud_flags"), "claim_id")
    assert len(page) == 5
    assert all(
        row["explanation"] and row["claim_id"] not in existing_claim_ids for row in page
    )

    report_before = command("collect-false-alarms", small_dir, tmp_path / "alarms")
    command("record-decisions", small_dir, log_dir, "--store", store_dir)
    store_args = ["--store", store_dir, "--log", log_dir]
    report_after = command(
        "collect-false-alarms", small_dir, tmp_path / "alarms", *store_args
    )
    assert report_after["false_alarms"] > report_before["false_alarms"]

    features_dir = inputs.save_feature_table(spark, small_dir)
    retrain_report = command(
        "retrain",
        features_dir,
        small_dir,
        tmp_path / "models",
        "--trees",
        5,
        *store_args,
    )
    assert retrain_report["false_positive_overrides"] == report_after["false_alarms"]

    statuses = command("triage", small_dir, tmp_path / "statuses", *store_args)
    assert command("compact-flags", store_dir)["superseded_folders"] == 3
    assert command("triage", small_dir, tmp_path / "statuses", *store_args) == statuses


def test_batch_flagging_uses_configured_rules_for_risk_levels(spark, odd_dir, tmp_path):
    profiles_dir = inputs.save_history_profiles(inputs.claim_history(spark, odd_dir))
    flags = flagging.flag_saves(
        spark, odd_dir, str(tmp_path), profiles_dir=profiles_dir, configured_rules=True
    ).table.toArrow()
    configured_flags, builtin_flags = (
        connect_duckdb(odd_dir)
        .sql(f"{build_statement(name)} ORDER BY claim_id")
        .to_arrow_table()
        for name in ("flag_with_configured_rules", "upsert_rule_flags")
    )
    assert_same_rows(flags, configured_flags)
    assert configured_flags["overall_risk_level"] != builtin_flags["overall_risk_level"]


def test_scoring_supports_salted_pseudonyms_and_rejects_mismatched_salt(
    spark, command, small_dir, tmp_path, monkeypatch
):
    _, model_dir, unsalted_profiles_dir = inputs.build_scoring_artifacts(
        spark, small_dir
    )
    # The salts are dummy test values.
    monkeypatch.setenv("CLAIM_SALT", "pepper")
    hash_args = ["--hash-length", 16, "--salt-variable", "CLAIM_SALT"]
    command(
        "clean", table_path(small_dir, "raw_claims"), tmp_path / "cleaned", *hash_args
    )
    command("build-profiles", tmp_path / "cleaned", tmp_path / "profiles")
    assert "pepper" not in (tmp_path / "profiles/_pseudonyms.json").read_text()

    def compute_scores(profiles_dir):
        assessor = Assessor.load(spark, small_dir, model_dir, str(profiles_dir))
        assessed_df = assessor.assess_latest(
            load_table(spark, small_dir, "claim_saves")
        )
        return column(assessed_df, "anomaly_score", "claim_id")

    assert compute_scores(tmp_path / "profiles") == compute_scores(
        unsalted_profiles_dir
    )
    monkeypatch.setenv("CLAIM_SALT", "paprika")
    with pytest.raises(ValueError, match="another length or salt"):
        compute_scores(tmp_path / "profiles")


def test_registry_loads_latest_released_model(spark, command, small_dir, tmp_path):
    features_dir = inputs.save_feature_table(spark, small_dir)
    first_release, second_release = (
        command("release", features_dir, tmp_path, "--trees", n) for n in (5, 10)
    )
    assert (first_release["version_id"], second_release["version_id"]) == (1, 2)
    assert load_model(spark, first_release["model_dir"]).forest.tree_count == 5

    scored_df = train_model(spark.read.parquet(features_dir), trees=10).scored
    rescored_df = load_model(spark, str(tmp_path / "registry")).transform(scored_df)
    assert column(rescored_df, "anomaly_score", "row_id") == column(
        scored_df, "anomaly_score", "row_id"
    )


def test_cli_exits_with_error_on_invalid_input(spark, small_dir, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["clean", table_path(small_dir, "insurees"), str(tmp_path / "out")])
    assert exc_info.value.code == 2
    assert "missing required columns: policy_code" in capsys.readouterr().err
    assert (
        cli.main(
            [
                "build-features",
                table_path(small_dir, "affiliate_claims"),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_queries_are_listed_and_run_by_name(
    spark, command, small_dir, tmp_path, capsys
):
    assert cli.main(["queries"]) == 0 and "top_codes" in capsys.readouterr().out
    command("query", "top_codes", small_dir, "--output", tmp_path / "codes")
    assert spark.read.parquet(str(tmp_path / "codes")).count() == 30


def test_interrupted_audit_resumes_with_same_result(
    spark, small_dir, tmp_path, monkeypatch
):
    source_path = table_path(small_dir, "raw_claims")
    audit_dir = str(tmp_path)

    def fail_after_partial_write(_, output):
        spark.range(1).write.parquet(output)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StagedAudit, "_build_features", fail_after_partial_write)
        audit(spark, source_path, audit_dir, trees=20)
    with pytest.raises(RuntimeError, match="needs stage 'features'"):
        audit(spark, source_path, audit_dir, trees=20, only_stage="model")

    resumed_run = audit(spark, source_path, audit_dir, trees=20)
    assert resumed_run.report["ran"] == ["features", "model", "scored"]
    resumed_rows = resumed_run.table.toArrow()
    assert audit(spark, source_path, audit_dir, trees=20).report["ran"] == []
    assert not StagedAudit(spark, source_path, audit_dir, trees=21).is_finished("model")

    assert (
        audit(spark, source_path, audit_dir, trees=20, only_stage="cleaned").table
        is None
    )
    assert_same_rows(
        audit(spark, source_path, audit_dir, trees=20).table.toArrow(), resumed_rows
    )


def test_appending_source_data_reruns_all_audit_stages(spark, small_dir, tmp_path):
    raw_df = load_table(spark, small_dir, "raw_claims")
    source_path = str(tmp_path / "export")
    raw_df.filter("row_id % 2 = 0").write.parquet(source_path)
    initial_count = audit(
        spark, source_path, str(tmp_path / "audit"), trees=5
    ).table.count()
    raw_df.filter("row_id % 2 = 1").write.mode("append").parquet(source_path)
    rerun = audit(spark, source_path, str(tmp_path / "audit"), trees=5)
    assert len(rerun.report["ran"]) == 4 and rerun.table.count() > 1.9 * initial_count


def test_flag_saves_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = records(
        flagging.flag_saves(spark, odd_dir, str(tmp_path)).table, "claim_id"
    )
    actual = repr(
        records(flagging.flag_saves(spark, odd_dir, str(tmp_path)).table, "claim_id")
    )
    assert actual == repr(first_run_rows)


def test_record_decisions_is_idempotent_and_preserves_existing_rows(
    spark, odd_dir, tmp_path
):
    first_run_rows = flagging.record_decisions(
        spark, odd_dir, str(tmp_path)
    ).table.toArrow()
    assert_same_rows(
        flagging.record_decisions(spark, odd_dir, str(tmp_path)).table.toArrow(),
        first_run_rows,
    )

    log_df = flagging.open_override_log(spark, str(tmp_path)).read()
    existing_df = load_table(spark, odd_dir, "reviewer_overrides")
    assert_same_rows(
        log_df.filter("request_id IS NULL").drop("request_id").toArrow(),
        existing_df.toArrow(),
    )
    assert len(set(column(log_df, "override_id"))) == existing_df.count() + len(
        first_run_rows["override_id"].drop_null()
    )


def test_extension_documents_omit_null_fields(command, odd_dir, tmp_path):
    command("export-extensions", odd_dir, tmp_path / "fhir")
    lines = [
        line
        for path in (tmp_path / "fhir").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    extensions_by_claim = {
        document["claim_id"]: document["extensions"]
        for document in map(json.loads, lines)
    }
    assert [list(entry) for entry in extensions_by_claim[-3]] == [
        ["url"],
        ["url", "valueString"],
        ["url", "valueString"],
    ]
    assert extensions_by_claim[-20] == []
