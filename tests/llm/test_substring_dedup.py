"""Test suffix arrays and substring deduplication against brute-force implementations."""

from os.path import commonprefix

import numpy as np
import pytest
from corpora import EDGE_CASE_TEXTS, replace_random_words, random_text
from hypothesis import example, given, settings
from hypothesis import strategies as st
from support import records

from claimscope.llm.substring_dedup import remove_duplicate_substrings
from claimscope.llm.suffix_array import permuted_lcp_array, suffix_array

BASE = random_text(1, 150)
PHRASE = random_text(2, 14)
TEXTS = [
    *EDGE_CASE_TEXTS,
    BASE,
    BASE,
    BASE[:99],
    BASE[50:150],
    "é" * 120,
    random_text(3, 60) * 3,
    *(replace_random_words(BASE, seed, 3) for seed in range(40)),
    *(
        f"{random_text(seed, 30)} {PHRASE} {random_text(-seed - 500, 30)}"
        for seed in range(100, 160)
    ),
    f"{random_text(4, 8000)} {BASE} {random_text(4, 500)}",
]


@settings(deadline=None)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=300).map(str.encode),
    st.integers(1, 4),
)
@example(random_text(5, 600, vocabulary=50).encode(), 2)
def test_suffix_and_lcp_arrays_match_naive_sort(fragment, repeats):
    text = fragment * repeats
    order = suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    lcp = permuted_lcp_array(np.frombuffer(text, np.uint8), order)[order]
    pairs = zip([len(text), *order], order)
    assert lcp.tolist() == [len(commonprefix([text[a:], text[b:]])) for a, b in pairs]


def reference_substring_dedup(texts, window):
    seen = set()
    for text in texts:
        data, removed_offsets = (text or "").encode(), set()
        for i in range(len(data) - window + 1):
            if data[i : i + window] in seen:
                removed_offsets.update(range(i, i + window))
            seen.add(data[i : i + window])
        kept_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_offsets
        )
        yield len(data), sorted(
            i for i in removed_offsets if i - 1 not in removed_offsets
        ), kept_bytes


@pytest.mark.parametrize(
    "window, shard_bytes", [(100, 1 << 19), (100, 4000), (20, 3000)]
)
def test_dedup_matches_reference_even_when_oversized_shards_are_split(
    documents, window, shard_bytes
):
    result_df = remove_duplicate_substrings(
        documents(TEXTS), window, shard_bytes=shard_bytes, block_bytes=20_000
    )
    actual = [
        (
            row["n_bytes"],
            [span["start"] for span in row["removed_spans"]],
            row["kept_bytes"],
        )
        for row in records(result_df, "doc_id")
    ]
    assert actual == list(reference_substring_dedup(TEXTS, window))


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(table):
    rows = [(None, BASE, "x"), (-7, BASE, "x"), (-7, BASE, "x")]
    result = remove_duplicate_substrings(
        table("doc_id long, text string, place string", rows)
    ).collect()
    actual = sorted((len(row.kept_bytes), row.doc_id) for row in result)
    assert actual == [(0, None), (len(BASE), -7), (len(BASE), -7)]


@pytest.mark.parametrize("texts", [[], ["short", None]])
def test_removes_nothing_when_input_is_empty_or_shorter_than_window(documents, texts):
    assert [
        row.removed_spans
        for row in remove_duplicate_substrings(documents(texts)).collect()
    ] == [[] for _ in texts]
