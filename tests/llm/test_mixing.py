"""Test entropy balancing against a pure-Python reference calculation."""

import re
from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from corpora import EDGE_CASE_TEXTS, split_words
from support import column, get_physical_plan, records

from claimscope.llm.mixing import MixConfig, apply_mix, plan_mix

MIX = MixConfig(weights=(5, 2, 1), budget=1.5)
SOURCES = ["", "B", "a", "hot", "s10", "s2", "~", "￿", "\U0001f600", None]


def corpus():
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 9000,
        *("w " * int(300 ** rng.random()) for _ in range(3000)),
    ]
    sources = rng.choices([*SOURCES, *["hot"] * 4], k=len(texts))
    return [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, (text, source) in enumerate(zip(texts, sources))
    ]


def reference_mixing_targets(sizes, weights, budget):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 2 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 2 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def plan(documents):
    return records(plan_mix(documents(corpus()), MIX), "doc_id")


@pytest.fixture(scope="module")
def by_source(plan):
    groups = defaultdict(list)
    for document, row in zip(corpus(), plan, strict=True):
        assert row["size"] == len(split_words(document["text"]))
        groups[document["source"]].append(row)
    return groups


def test_targets_allocate_budget_by_weight_up_to_cap(by_source):
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(SOURCES)}
    targets = reference_mixing_targets(sizes, weights, 1.5 * sum(sizes.values()))
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    for source, rows in by_source.items():
        ((size, target),) = {(row["source_size"], row["target"]) for row in rows}
        assert (size, target) == (sizes[source], pytest.approx(targets[source], 1e-12))


def test_sampling_rates_meet_targets_with_one_exponential_tilt_per_source(by_source):
    for rows in by_source.values():
        expected_size = sum(row["rate"] * row["size"] for row in rows)
        assert expected_size == pytest.approx(rows[0]["target"], abs=0.02)
        tilts = [
            log(row["rate"] / 1.5) / row["size"]
            for row in rows
            if 1e-9 < row["rate"] < 2
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))


def test_rounding_error_is_at_most_half_a_document(by_source):
    for rows in by_source.values():
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 2 for row in rows
        )
        max_size = max(
            (row["size"] for row in rows if row["rate"] % 1 > 1e-6), default=0
        )
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max_size / 2
        )


def test_apply_mix_matches_plan_regardless_of_partitioning(
    documents, plan, broadcast_limit, all_partitions
):
    broadcast_limit(-1)
    docs_df = documents(
        corpus()[::-1], "doc_id long, text string, source string, size string"
    )
    mixed_df = apply_mix(docs_df.repartition(7), MIX)
    assert mixed_df.columns == docs_df.columns
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(mixed_df))
    copies = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    assert copies == Counter({row["doc_id"]: row["copies"] for row in plan})


def test_named_weights_with_ties_null_ids_and_empty_sources(documents):
    rows = [{"doc_id": doc_id, "text": "a b", "source": "x"} for doc_id in range(20)]
    rows += [{"text": "a b", "source": None}] * 2 + [
        {"text": "a " * 36, "source": "unwanted"}
    ]
    rows += [{"doc_id": 99, "text": None, "source": "empty"}]
    config = MixConfig({"x": 1, None: 1, "empty": 1}, budget=0.25)
    sampled_sizes = Counter()
    for row in plan_mix(documents(rows), config).collect():
        sampled_sizes[row.source_size] += row.taken
    assert sampled_sizes == {40: 12, 4: 8, 36: 0, 0: 0}


def test_rates_just_below_an_integer_are_rounded_up(documents):
    sizes = {f"s{size}": size for size in range(1, 60)}
    rows = [
        {"doc_id": size, "text": "w " * size, "source": name}
        for name, size in sizes.items()
    ]
    rows.append({"doc_id": 0, "text": "w " * 1000, "source": "unwanted"})
    total = sum(sizes.values())
    config = MixConfig(
        {name: size / 7 for name, size in sizes.items()}, total / (total + 1000)
    )
    assert column(plan_mix(documents(rows), config), "copies", "doc_id") == [0] + [
        1
    ] * len(sizes)


def test_empty_input_returns_no_rows(documents):
    assert plan_mix(documents([]), MIX).count() == 0
