"""CLI tests for the corpus jobs. All texts, including the email address, are synthetic."""

import json

import pytest
from corpora import replace_random_words, random_text
from support import column, records

from claimscope.llm.jobs import main
from claimscope.llm.language_id import LanguageFilter
from claimscope.llm.model_files import load_model, save_model
from claimscope.llm.quality_classifier import QualityClassifier

ITEM = random_text(50, 12)
TEXTS = [random_text(seed, 120) for seed in range(6)]
TEXTS += [
    replace_random_words(TEXTS[0], 0, 1),
    f"{random_text(7, 80)} {ITEM}",
    "write to jo@example.org",
    None,
]


@pytest.fixture(scope="module")
def inputs(documents, table, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "ab"[doc_id % 2],
            "source": "xy"[doc_id % 2],
        }
        for doc_id, text in enumerate(TEXTS)
    ]
    tables = {
        "docs": documents(rows),
        "items": table("item_id long, text string", [(1, ITEM)]),
        "labels": table(
            "doc_id long, quality int", [(i, int(i < 8)) for i in range(10)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / name))
    return {name: str(data_dir / name) for name in tables}


@pytest.fixture
def run(inputs, capsys):
    """Return a function that runs a CLI command on the documents and parses its JSON report."""

    def run_command(name, *args):
        assert main([name, inputs["docs"], *map(str, args)]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    "name, others, dropped",
    [
        ("filter-quality", [], {8, 9}),
        ("near-dedup", [], {6}),
        ("decontaminate", ["items"], {7}),
    ],
)
def test_filters_drop_only_expected_documents(
    spark, inputs, run, output, name, others, dropped
):
    report = run(name, *map(inputs.get, others), output)
    assert (report["read"], report["written"]) == (10, 10 - len(dropped))
    assert set(column(spark.read.parquet(output), "doc_id")) == set(range(10)) - dropped


@pytest.mark.parametrize(
    "train, others, apply, fitted",
    [
        (
            "train-language-id",
            [],
            "identify-languages",
            lambda *dfs: LanguageFilter.fit(*dfs).predict,
        ),
        (
            "train-quality",
            ["labels"],
            "score-quality",
            lambda *dfs: QualityClassifier.fit(*dfs).score,
        ),
    ],
    ids=["languages", "quality"],
)
def test_saved_model_matches_freshly_fitted_model(
    spark, inputs, run, tmp_path, output, train, others, apply, fitted
):
    run(train, *map(inputs.get, others), tmp_path / "model")
    run(apply, tmp_path / "model", output)
    input_dfs = [spark.read.parquet(inputs[name]) for name in ["docs", *others]]
    expected_df = fitted(*input_dfs)(input_dfs[0])
    assert records(spark.read.parquet(output), "doc_id") == records(
        expected_df, "doc_id"
    )


def test_redaction_does_not_retain_original_text(spark, run, tmp_path, output):
    run("train-pii", tmp_path / "model")
    run("redact", tmp_path / "model", output)
    redacted_df = spark.read.parquet(output)
    assert redacted_df.columns == ["doc_id", "text", "lang", "source"]
    assert column(redacted_df, "text", "doc_id") == [
        *TEXTS[:8],
        "write to [email]",
        None,
    ]


def test_language_model_vocabulary_covers_all_training_tokens(
    spark, run, tmp_path, output
):
    summary = run("train-language-model", tmp_path / "model", "--order", 1)
    run("score-language-model", tmp_path / "model", output)
    assert sum(column(spark.read.parquet(output), "n_known")) == summary["train_tokens"]


def test_duplicate_substrings_are_removed_from_later_document(spark, run, output):
    run("cut-repeats", output)
    assert column(
        spark.read.parquet(output).filter("size(removed_spans) > 0"), "doc_id"
    ) == [6]


def test_mix_applies_source_weights(spark, run, output):
    run("mix", output, "--weights", '{"x": 1}', "--budget", 2)
    assert column(spark.read.parquet(output), "doc_id", "doc_id") == sorted(
        [*range(0, 10, 2)] * 2
    )


def test_pack_report_matches_output(spark, run, output):
    report = run("pack", output, "--sequence-length", 64)
    sizes = column(spark.read.parquet(output), "n_tokens")
    assert (report["sequences"], report["tokens"], max(sizes)) == (
        len(sizes),
        sum(sizes),
        64,
    )


def test_rejects_invalid_arguments(spark, documents, inputs, tmp_path, output, capsys):
    model_path = str(tmp_path / "model")
    docs_path = inputs["docs"]
    save_model(spark, LanguageFilter.fit(documents([])), model_path)
    assert load_model(spark, LanguageFilter, model_path).languages == []
    for args, message in [
        (["filter-quality", docs_path, docs_path], "exists already"),
        (["train-pii", docs_path, model_path], "exists already"),
        (
            ["filter-quality", inputs["labels"], output],
            "missing required columns: text",
        ),
        (["filter-quality", model_path, output], "is not Parquet"),
        (["redact", docs_path, model_path, output], "holds no PiiDetector"),
        (["score-quality", docs_path, output, output], "no model at"),
        (["score-language-model", docs_path, output, output], "no model at"),
    ]:
        with pytest.raises(SystemExit, match="2"):
            main(args)
        assert message in capsys.readouterr().err
