"""Tests for the prefix-filtered join against a brute-force sliding-window search."""

from math import ceil

import numpy as np
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    windows,
    split_words,
)
from support import column, get_physical_plan, records

from claimscope.llm.decontamination import drop_contaminated, find_contamination
from claimscope.llm.matching import MatchConfig
from claimscope.llm.sieve import Sieve

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"
LONG = random_text(1, 30)
OTHER = random_text(2, 12)
ITEMS = [
    (2, LONG),
    (2, LONG),
    (10, LONG),
    (3, OTHER),
    (4, "One, TWO!"),
    (5, "école"),
    (6, "?!"),
]
ITEMS += [(7, None), (None, "a a a a a"), (8, random_text(3, 40, vocabulary=3))]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{random_text(4, 20)} {LONG.upper().replace(' ', ' - ')} {random_text(5, 20)} {OTHER}",
    " ".join(LONG.split()[:9]),
    " ".join(LONG.split()[9:19]),
    replace_random_words(LONG, 6, 2),
    "une école",
    random_text(7, 300, vocabulary=3),
    f"{random_text(8, 3000)} {OTHER}",
]


def reference_leaks(text, config):
    words = split_words(text, WORD_PATTERN)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        window_size = min(config.window, len(split_words(item_text, WORD_PATTERN)))
        shingle_size = min(config.shingle, window_size)
        for window in (
            windows(split_words(item_text, WORD_PATTERN), window_size)
            if window_size
            else []
        ):
            item_shingles, doc_shingles = windows(window, shingle_size), windows(
                words, shingle_size
            )
            for start in range(len(words) - window_size + 1):
                overlap = sum(
                    a == b
                    for a, b in zip(
                        item_shingles, doc_shingles[start : start + len(item_shingles)]
                    )
                )
                if overlap >= ceil(config.containment * len(item_shingles)):
                    hit_positions.update(range(start, start + window_size))
                    item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids - {"None"})


@pytest.mark.parametrize("index_bytes", [10**6, 500])
@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(8, 2, 0.5)])
def test_contamination_matches_brute_force_search(
    documents, table, matching, index_bytes
):
    result_df = find_contamination(
        documents(TEXTS), table(ITEM_SCHEMA, ITEMS), matching, index_bytes=index_bytes
    )
    actual = [
        (row["n_words"], row["hit_words"], row["item_ids"])
        for row in records(result_df, "doc_id")
    ]
    assert actual == [reference_leaks(text, matching) for text in TEXTS]
    assert actual[len(EDGE_CASE_TEXTS)][2] == ["10", "2", "3"]


def test_preserves_clean_rows_without_shuffle(table):
    rows = [
        (1, "clean", "mine"),
        (1, "clean", "mine"),
        (None, None, None),
        (2, LONG, "gone"),
    ]
    docs = table("doc_id long, text string, hit_words string", rows)
    clean_df = drop_contaminated(docs, table(ITEM_SCHEMA, ITEMS))
    assert [tuple(row) for row in clean_df.collect()] == rows[:3]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_salted_shuffle_matches_index_lookup(table, broadcast_limit):
    rows = [(None, "mine", text, i) for i, text in enumerate([*TEXTS, *[LONG] * 30])]
    docs = table("doc_id long, hit_words string, text string, key int", rows)
    indexed_df = find_contamination(docs, table(ITEM_SCHEMA, ITEMS))
    broadcast_limit(-1)
    shuffled_df = find_contamination(docs, table(ITEM_SCHEMA, ITEMS), index_bytes=0)
    assert shuffled_df.dtypes == indexed_df.dtypes
    assert records(shuffled_df, "key") == records(indexed_df, "key")


@pytest.mark.parametrize("max_bytes, strangers", [(10**6, 0.002), (8, 1)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, max_bytes, strangers):
    bloom = Sieve.of(spark.range(-5000, 5000), "id", max_bytes)
    assert (
        bloom.words.nbytes <= max_bytes and bloom.passes(np.arange(-5000, 5000)).all()
    )
    assert bloom.passes(np.arange(5000, 100_000)).mean() <= strangers


def test_shuffle_path_finds_no_matches_when_benchmark_has_no_words(documents, table):
    result_df = find_contamination(
        documents([LONG]), table(ITEM_SCHEMA, [(1, "?!"), (2, None)]), index_bytes=0
    )
    assert column(result_df, "hit_words") == [[]]


def test_empty_tables(documents, table):
    assert find_contamination(documents([]), table(ITEM_SCHEMA, ITEMS)).count() == 0
    assert column(
        find_contamination(documents([LONG]), table(ITEM_SCHEMA, [])), "hit_words"
    ) == [[]]
