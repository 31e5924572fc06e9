"""Test the LSH forest against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_text,
    windows,
    split_words,
)
from support import records

from claimscope.llm import components, near_duplicates
from claimscope.llm.components import connected_components
from claimscope.llm.lsh_forest import Forest
from claimscope.llm.near_duplicates import drop_near_duplicates, group_near_duplicates

BASE = random_text(1, 200)
BOILERPLATE = random_text(2, 100)
CHAIN_TOKENS = [f"c{i}" for i in range(300)]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(replace_random_words(BASE, seed, 1 + seed % 7) for seed in range(150)),
    *[BASE, BASE.upper()] * 20,
    *(f"{BOILERPLATE} {random_text(seed, 10 + seed % 40)}" for seed in range(200, 300)),
    *(" ".join(CHAIN_TOKENS[start : start + 93]) for start in range(0, 200, 10)),
    "k l m n o p q r",
    "k l m n o p q",
    random_text(3, 20_000),
    replace_random_words(random_text(3, 20_000), 4, 100),
]
Random(0).shuffle(TEXTS)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def test_groups_match_brute_force_comparison(documents, monkeypatch, all_partitions):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 8000)
    tokenized = [split_words(text) for text in TEXTS]
    shingles = [
        set(windows(words, min(4, len(words)))) if words else set()
        for words in tokenized
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    actual = records(
        group_near_duplicates(documents(TEXTS), Forest(shingle=4)), "doc_id"
    )
    assert [tuple(row.values()) for row in actual] == [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def test_connected_components_on_path_star_and_random_graphs(
    table, all_partitions, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_AT_ONCE", 100)
    rng = Random(1)
    path = rng.sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((999, node) for node in range(400, 700)), (5, 5)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table("a long, b long", edges).repartition(8)
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_region_depth_increases_until_within_size_limit():
    forest = Forest(min_depth=2, depth=4, region_size=3)
    prefix_lengths = np.array([0, 2, 2, 1, 3, 3, 2, 4, 0])
    pairs = {
        (row, row + gap)
        for rows, gap, _ in forest.neighbours(prefix_lengths)
        for row in rows
    }
    assert pairs == {(1, 2), (2, 3), (1, 3), (4, 5), (5, 6), (4, 6), (6, 7), (7, 8)}
    assert forest.crowded(prefix_lengths).tolist() == [0, 4, 5, 6, 7, 8, 9]


def test_deduplication_keeps_one_unchanged_row_per_group(table):
    rows = [
        (1, BASE, "a"),
        (1, BASE, "a"),
        (2, replace_random_words(BASE, 1, 1), "b"),
        (3, None, "c"),
    ]
    rows += [(4, None, "d"), (None, BASE, "e")]
    deduped_df = drop_near_duplicates(
        table("doc_id long, text string, kept string", rows)
    )
    assert [tuple(row.values()) for row in records(deduped_df, "kept")] == [
        rows[0],
        *rows[3:],
    ]


def test_lower_threshold_preserves_recall(documents):
    assert Forest.for_threshold(0.8) == Forest()
    with pytest.raises(ValueError, match="reliably"):
        Forest.for_threshold(0.1)
    starts = [100 * pair + shift for pair in range(60) for shift in (0, 10)]
    texts = [" ".join(map(str, range(start, start + 34))) for start in starts]
    groups = records(
        group_near_duplicates(documents(texts), Forest.for_threshold(0.5)), "doc_id"
    )
    assert [row["kept"] for row in groups] == [True, False] * 60


def test_empty_input_returns_no_rows(documents):
    assert group_near_duplicates(documents([])).count() == 0


def test_rejects_invalid_forest_config():
    with pytest.raises(ValueError, match="not a usable forest"):
        Forest(min_depth=9)
