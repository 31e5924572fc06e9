"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from claimscope.llm.decontamination import find_contamination
from claimscope.llm.katz import KatzModel
from claimscope.llm.language_id import LanguageFilter
from claimscope.llm.lsh_forest import Forest
from claimscope.llm.mixing import MixConfig, plan_mix
from claimscope.llm.near_duplicates import group_near_duplicates
from claimscope.llm.packing import write_packed
from claimscope.llm.pii import PiiDetector
from claimscope.llm.pii_patterns import BASE_PII_TYPES
from claimscope.llm.quality_classifier import QualityClassifier
from claimscope.llm.repetition import evaluate_quality
from claimscope.llm.substring_dedup import remove_duplicate_substrings
from claimscope.llm.tokenization import Vocabulary
from claimscope.session import apply_runtime_defaults
from claimscope.sources.scratch import scratch_path
from claimscope.sources.tables import table_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_copies=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `labels` table from `data_dir`."""
    return apply_runtime_defaults(spark).read.parquet(table_path(data_dir, name))


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Return a `held_out` flag for ids that CRC-32 hashes to `fold`. It is false for null ids."""
    doc_fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return doc_fold.eqNullSafe(fold).alias("held_out")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matched items."""
    leaks_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(0, 10)
    model, scored_df = KatzModel.fit_and_score(
        docs, ~held_out, scratch_path(spark, "katz-model")
    )
    return scored_df.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.summary.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(1, 3)
    predictions_df = LanguageFilter.fit(docs.filter(~held_out)).predict(docs)
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence PII counts and digest, plus all detected spans."""

    def format_spans(column: str) -> Column:
        parts = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_base_spans(pii_type: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span.kind == pii_type)
        return size(matching_spans).cast("long").alias(f"n_{pii_type}")

    docs = read_corpus_table(spark, data_dir)
    spans_df = PiiDetector.fit(docs).find(docs)
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, BASE_PII_TYPES),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups, linking documents that share 80% of their 4-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir), Forest(shingle=4))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, failed rules and `kept` flag."""
    quality_df = evaluate_quality(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into token sequences, write them to a scratch path and read them back."""
    docs = read_corpus_table(spark, data_dir)
    return write_packed(docs, scratch_path(spark, "packed"), Vocabulary.load())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training on two thirds of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = is_in_fold(1, 3)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = QualityClassifier.fit(docs, labels).score(docs)
    return scored_df.select("doc_id", held_out, "score", predicted)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that `TRAINING_MIX` samples from each document."""
    return plan_mix(read_corpus_table(spark, data_dir), TRAINING_MIX)
