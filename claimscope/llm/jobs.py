"""Corpus processing jobs that read documents from a Parquet `source` and write to a new path."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, struct, when

from claimscope.jobs import JobResult
from claimscope.jobs.commands import add_job, run_job
from claimscope.llm import pii
from claimscope.llm.decontamination import drop_contaminated
from claimscope.llm.katz import KatzConfig, KatzModel
from claimscope.llm.language_id import LanguageFilter
from claimscope.llm.lsh_forest import Forest
from claimscope.llm.matching import MatchConfig
from claimscope.llm.mixing import MixConfig, apply_mix
from claimscope.llm.model_files import load_model, require_unused, save_model
from claimscope.llm.near_duplicates import drop_near_duplicates
from claimscope.llm.packing import SEQUENCE_LENGTH, write_packed
from claimscope.llm.quality_classifier import MAX_EXAMPLES, QualityClassifier
from claimscope.llm.repetition import QualityThresholds, drop_low_quality
from claimscope.llm.substring_dedup import remove_duplicate_substrings
from claimscope.llm.tokenization import Vocabulary
from claimscope.operators.validation import require_columns
from claimscope.session import apply_runtime_defaults
from claimscope.sources.files import is_parquet
from claimscope.sources.scratch import scratch_scope, write_and_reload


def _read_corpus(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    if not is_parquet(spark, path):
        raise ValueError(f"{path} is not Parquet")
    return require_columns(apply_runtime_defaults(spark).read.parquet(path), columns)


def _transform_and_write(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], output: str
) -> JobResult:
    require_unused(docs.sparkSession, output)
    with scratch_scope(docs.sparkSession):
        output_df = write_and_reload(transform(docs), output)
    return JobResult(
        output_df,
        {"read": docs.count(), "written": output_df.count(), "output": output},
    )


def _train[Model](
    docs: DataFrame, fit: Callable[[DataFrame], Model], path: str
) -> Model:
    require_unused(docs.sparkSession, path)
    with scratch_scope(docs.sparkSession):
        model = fit(docs)
    save_model(docs.sparkSession, model, path)
    return model


def filter_quality(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    min_words: int = QualityThresholds.min_words,
) -> JobResult:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    thresholds = QualityThresholds(min_words=min_words)
    return _transform_and_write(
        _read_corpus(spark, source, "text"),
        lambda df: drop_low_quality(df, thresholds),
        output,
    )


def near_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    shingle: int = Forest.shingle,
    threshold: float = Forest.threshold,
) -> JobResult:
    """Keep one document from each cluster of near-duplicates."""
    docs = _read_corpus(spark, source, "doc_id", "text")
    forest = Forest.for_threshold(threshold, shingle)
    return _transform_and_write(
        docs, lambda df: drop_near_duplicates(df, forest), output
    )


def cut_repeats(
    spark: SparkSession, source: str, output: str, *, window: int = 100
) -> JobResult:
    """Deduplicate long substrings and write each text's remaining bytes and removed spans."""
    docs = _read_corpus(spark, source, "doc_id", "text")
    return _transform_and_write(
        docs, lambda df: remove_duplicate_substrings(df, window), output
    )


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    *,
    window: int = MatchConfig.window,
    shingle: int = MatchConfig.shingle,
    containment: float = MatchConfig.containment,
) -> JobResult:
    """Drop documents that contain a benchmark passage."""
    docs = _read_corpus(spark, source, "text")
    items = _read_corpus(spark, benchmark, "item_id", "text")
    config = MatchConfig(window, shingle, containment)
    return _transform_and_write(
        docs, lambda df: drop_contaminated(df, items, config), output
    )


def train_language_model(
    spark: SparkSession, source: str, model: str, *, order: int = KatzConfig.order
) -> JobResult:
    """Train a Katz backoff n-gram model on a corpus."""
    require_unused(spark, model)
    with scratch_scope(spark):
        fitted = KatzModel.fit(
            _read_corpus(spark, source, "doc_id", "text"), model, KatzConfig(order)
        )
    return JobResult(None, asdict(fitted.summary))


def score_language_model(
    spark: SparkSession, source: str, model: str, output: str
) -> JobResult:
    """Write the log10 probability of each document under a saved language model."""
    fitted = KatzModel.load(spark, model)
    return _transform_and_write(
        _read_corpus(spark, source, "doc_id", "text"), fitted.score, output
    )


def train_language_id(spark: SparkSession, source: str, model: str) -> JobResult:
    """Train a language identification model on the documents that have a `lang` label."""
    fitted = _train(
        _read_corpus(spark, source, "text", "lang"), LanguageFilter.fit, model
    )
    rates = dict(zip(fitted.languages, fitted.false_positive_rates().tolist()))
    return JobResult(None, {"false_positive_rates": rates})


def identify_languages(
    spark: SparkSession, source: str, model: str, output: str
) -> JobResult:
    """Add `lang_pred` and its `score` to each document."""
    fitted = load_model(spark, LanguageFilter, model)
    return _transform_and_write(
        _read_corpus(spark, source, "text"), fitted.predict, output
    )


def train_pii(
    spark: SparkSession,
    source: str,
    model: str,
    *,
    max_examples: int = pii.MAX_EXAMPLES,
) -> JobResult:
    """Train a PII detector on an unlabelled corpus."""
    docs = _read_corpus(spark, source, "text")
    fitted = _train(docs, lambda df: pii.PiiDetector.fit(df, max_examples), model)
    return JobResult(
        None, {"priors": dict(zip(pii.PII_TYPES, fitted.label_model.priors.tolist()))}
    )


def redact(spark: SparkSession, source: str, model: str, output: str) -> JobResult:
    """Replace PII in the `text` column with placeholders such as [email]."""
    detector = load_model(spark, pii.PiiDetector, model)

    def redact_text(docs: DataFrame) -> DataFrame:
        redacted_df = detector.redact(docs.select(struct("*").alias("row"), "text"))
        text = when(isnotnull("text"), col("redacted"))
        return redacted_df.withColumn("row", col("row").withField("text", text)).select(
            "row.*"
        )

    return _transform_and_write(
        _read_corpus(spark, source, "text"), redact_text, output
    )


def train_quality(
    spark: SparkSession,
    source: str,
    labels: str,
    model: str,
    *,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> JobResult:
    """Train a binary classifier on a 0/1 column of the labels table."""
    labels_df = _read_corpus(spark, labels, "doc_id", label)

    def fit(docs: DataFrame) -> QualityClassifier:
        return QualityClassifier.fit(docs, labels_df, label, max_examples=max_examples)

    fitted = _train(_read_corpus(spark, source, "doc_id", "text"), fit, model)
    return JobResult(None, {"temperature": fitted.network.temperature})


def score_quality(
    spark: SparkSession, source: str, model: str, output: str
) -> JobResult:
    """Add `score`, the predicted probability of label 1, to each document."""
    fitted = load_model(spark, QualityClassifier, model)
    return _transform_and_write(
        _read_corpus(spark, source, "text"), fitted.score, output
    )


def mix(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    weights: str = "[1]",
    budget: float = MixConfig.budget,
    max_copies: int = MixConfig.max_copies,
) -> JobResult:
    """Downsample or upsample documents so each source has its target share of the words.

    `weights` is JSON: either an object keyed by source, such as {"books": 3, "web": 1}, or a list
    of weights assigned to the sources in order.
    """
    config = MixConfig(json.loads(weights), budget, max_copies)
    docs = _read_corpus(spark, source, "doc_id", "text", "source")
    return _transform_and_write(docs, lambda df: apply_mix(df, config), output)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    vocabulary: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
) -> JobResult:
    """Tokenise all documents and write them as packed training sequences."""
    require_unused(spark, output)
    docs = _read_corpus(spark, source, "doc_id", "text")
    packed = write_packed(docs, output, Vocabulary.load(vocabulary), sequence_length)
    n_sequences, n_tokens = packed.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    padding = n_sequences * sequence_length - n_tokens
    return JobResult(
        packed, {"sequences": n_sequences, "tokens": n_tokens, "padding": padding}
    )


JOBS = (
    filter_quality,
    near_dedup,
    cut_repeats,
    decontaminate,
    train_language_model,
    score_language_model,
    train_language_id,
    identify_languages,
    train_pii,
    redact,
    train_quality,
    score_quality,
    mix,
    pack,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one of the `JOBS`. The exit status is 2 for invalid input."""
    parser = argparse.ArgumentParser(
        prog="claimscope.llm", description="Prepare text on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        add_job(commands, job)
    arguments = vars(parser.parse_args(argv))
    return run_job(parser, arguments.pop("job"), arguments)
