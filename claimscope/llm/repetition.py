"""Quality filters based on repetition coverage: the fraction of a text that is repeated content."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from claimscope.llm.arrays import GOLDEN_RATIO_64, interval_mask, hash_rows, group_sums
from claimscope.llm.batches import add_kernel_columns
from claimscope.llm.words import NON_SPACE, Words, byte_class, hash_spans

# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
# The n-gram size, in words, used to compute `n_repeat_words`.
REPEAT_NGRAM_SIZE = 3
# Maximum fraction of a text covered by repeated n-grams, keyed by n-gram size.
NGRAM_COVERAGE_LIMITS = {5: 0.45, 7: 0.40, 10: 0.35}

_SYMBOL_BYTES = byte_class(SYMBOLS)
_WORD_CHARACTER_STARTS = byte_class(
    b for b in range(256) if NON_SPACE[b] and b >> 6 != 0b10
)
_COUNT_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a text must meet to be kept. Coverage is a fraction of non-whitespace characters.

    Coverage includes the first occurrence of a repeated n-gram, but not of a duplicate line.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )
    max_line_coverage: float = 0.30
    max_symbols_per_word: float = 0.30

    def base_failures(self) -> dict[str, Column]:
        """Return the failure conditions of the word-count rules, keyed by rule name."""
        n_words = col("n_words")
        n_repeated = col("n_repeat_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * n_repeated > self.max_repeat_word_percent * n_words,
        }

    def failures(self) -> dict[str, Column]:
        """Return the failure conditions of all rules, keyed by rule name."""
        limits = sorted(self.max_ngram_coverage.items())
        return {
            **self.base_failures(),
            **{
                f"repeated_{n}_grams": col(f"coverage_{n}") > limit
                for n, limit in limits
            },
            "repeated_lines": col("line_coverage") > self.max_line_coverage,
            "symbols": col("n_symbols") > self.max_symbols_per_word * col("n_words"),
        }


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add quality metrics and rule results, replacing any existing columns with the same names.

    - `n_words`: whitespace-delimited words; `word_chars`: their total length in code points
    - `n_symbols`: characters in `SYMBOLS`
    - `n_dup_lines`, `line_coverage`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by trigrams that occur more than once in the text
    - `coverage_<n>`: character coverage of repeated n-grams, for each size in `thresholds`
    - `failed_rules`: rule names; `base_failed`: a word-count rule failed; `kept`: no rule failed

    Results depend only on each row's text, so no shuffle is needed. Null or empty text scores 0 on
    every metric and fails `too_short`.
    """
    widths = sorted(thresholds.max_ngram_coverage)
    coverage_cols = ["line_coverage", *(f"coverage_{width}" for width in widths)]
    schema = ", ".join([_COUNT_SCHEMA, *(f"{name} double" for name in coverage_cols)])
    failed_rules = _true_condition_names(thresholds.failures())
    return add_kernel_columns(
        docs, partial(_compute_text_metrics, widths=widths), schema
    ).withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": size(_true_condition_names(thresholds.base_failures())) > 0,
            "kept": size(failed_rules) == 0,
        }
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with their columns unchanged."""
    quality_df = evaluate_quality(
        docs.select(struct("*").alias("row"), "text"), thresholds
    )
    return quality_df.where("kept").select("row.*")


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def _compute_text_metrics(texts: list[bytes], widths: list[int]) -> list[np.ndarray]:
    words = Words(texts)
    word_bounds = np.append(words.starts, len(words.data))
    word_lengths = group_sums(words.bytes_in(_WORD_CHARACTER_STARTS), word_bounds)
    word_chars = group_sums(word_lengths, words.bounds)

    def compute_coverage(is_covered: np.ndarray) -> np.ndarray:
        return group_sums(word_lengths * is_covered, words.bounds) / np.maximum(
            word_chars, 1
        )

    dup_line_starts, dup_line_ends = _find_duplicate_lines(words)
    repeat_masks = {
        width: interval_mask(len(words), starts, starts + width)
        for width, starts in _find_repeated_ngrams(
            words, max([REPEAT_NGRAM_SIZE, *widths])
        )
        if width in (REPEAT_NGRAM_SIZE, *widths)
    }
    return [
        words.counts,
        word_chars,
        group_sums(words.bytes_in(_SYMBOL_BYTES), words.text_bounds),
        np.bincount(words.owner[dup_line_starts], minlength=len(texts)),
        group_sums(repeat_masks[REPEAT_NGRAM_SIZE], words.bounds),
        compute_coverage(interval_mask(len(words), dup_line_starts, dup_line_ends)),
        *(compute_coverage(repeat_masks[width]) for width in widths),
    ]


def _find_repeated_ngrams(
    words: Words, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the start indices of the n-grams repeated within their text.

    A repeated n-gram must have a repeated prefix, so the rolling hash is only extended for repeats.
    """
    starts = np.arange(len(words))
    hashes = hash_rows([words.owner, words.hashes])
    text_ends = words.bounds[words.owner + 1]
    for width in range(1, max_width + 1):
        is_repeated = pd.Series(hashes, copy=False).duplicated(keep=False).to_numpy()
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield width, starts
        can_extend = starts + width < text_ends[starts]
        starts = starts[can_extend]
        hashes = hashes[can_extend] * GOLDEN_RATIO_64 + words.hashes[starts + width]


def _find_duplicate_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) word ranges of lines that duplicate an earlier line in their text."""
    ends = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    start_idx = np.searchsorted(words.starts, starts)
    end_idx = np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(end_idx > start_idx)
    hashes = hash_spans(words.data, starts[lines], ends[lines])
    lines = lines[
        pd.Index(hash_rows([words.owner[start_idx[lines]], hashes])).duplicated()
    ]
    return start_idx[lines], end_idx[lines]
