"""Test repetition metrics against a pure-Python reference implementation."""

from collections import Counter
from random import Random

import pytest
from corpora import EDGE_CASE_TEXTS, random_text, windows, split_words
from support import column, get_physical_plan, records

from claimscope.llm.repetition import drop_low_quality, evaluate_quality


def reference_repetition_metrics(text):
    words = split_words(text, lower=False)
    n_chars = sum(map(len, words))

    def find_repeated_words(width):
        ngrams = windows(words, width)
        counts = Counter(ngrams)
        starts = [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]
        return [
            words[i] for i in {i + offset for i in starts for offset in range(width)}
        ]

    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    return {
        "n_words": len(words),
        "word_chars": n_chars,
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(find_repeated_words(3)),
        "line_coverage": len("".join(split_words(" ".join(duplicate_lines))))
        / max(n_chars, 1),
        **{
            f"coverage_{n}": len("".join(find_repeated_words(n))) / max(n_chars, 1)
            for n in (5, 7, 10)
        },
        "base_failed": len(words) < 50 or 2 * len(find_repeated_words(3)) > len(words),
    }


def test_metrics_match_reference(documents):
    rng = Random(1)
    parts = ["a ", "A ", "é|é ", "\n", "b\n", "<#> \r\n"]
    texts = [*EDGE_CASE_TEXTS, random_text(1, 200_000, vocabulary=40)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(200))) for _ in range(200)]
    for text, row in zip(
        texts, records(evaluate_quality(documents(texts)), "doc_id"), strict=True
    ):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_reports_failed_rules_for_each_quality_issue(documents):
    clean = random_text(2, 100)
    passage = random_text(3, 36)
    texts = [
        clean,
        random_text(2, 49),
        f"{passage} {clean} {passage}",
        clean.replace(" ", " | "),
    ]
    texts.append(
        "\nmenu-menu-menu-menu\n".join(random_text(seed, 4) for seed in range(10, 30))
    )
    assert column(evaluate_quality(documents(texts)), "failed_rules", "doc_id") == [
        [],
        ["too_short"],
        ["repeated_7_grams", "repeated_10_grams"],
        ["symbols"],
        ["repeated_lines"],
    ]


def test_filter_preserves_valid_rows_and_evaluates_udf_once(table):
    rows = [
        (None, random_text(4, 60), "x"),
        (1, random_text(5, 60), "y"),
        (1, random_text(5, 60), "y"),
    ]
    filtered_df = drop_low_quality(
        table("doc_id long, text string, kept string", [*rows, (2, None, "z")])
    )
    assert [tuple(row) for row in filtered_df.collect()] == rows
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_output_overwrites_columns_with_the_same_name(documents):
    result_df = evaluate_quality(
        documents([], "doc_id long, text string, N_WORDS string, kept int")
    )
    assert (
        dict(result_df.dtypes).items()
        >= {"n_words": "bigint", "kept": "boolean"}.items()
    )
    assert result_df.count() == 0
