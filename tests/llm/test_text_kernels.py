"""Test word splitting, column packing and block-wise aggregation."""

from collections import Counter

import numpy as np
import pytest
from corpora import random_text, windows, split_words
from hypothesis import given, settings
from hypothesis import strategies as st

from claimscope.llm.arrays import slice_by_weight, sort_hashes
from claimscope.llm.batches import text_bytes
from claimscope.llm.blocks import aggregate, make_blocks, pack, unpack
from claimscope.llm.words import Words
from claimscope.sources.scratch import materialize


@settings(deadline=None)
@given(st.lists(st.text("aAb é\n\t\x00", max_size=40), min_size=1, max_size=6))
def test_word_and_ngram_hashes_are_consistent_and_collision_free(texts):
    words = Words([text.encode() for text in texts], lower=True)
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    word_bytes = words.spelling(np.arange(len(words))).to_pylist()
    assert word_bytes == [word.encode() for text in expected for word in text]
    for width in (1, 3):
        ngrams = [ngram for text in expected for ngram in windows(text, width)]
        starts, hashes = words.ngrams(width)
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )
        assert (
            words.phrase_hashes(starts, np.full(len(starts), width)) == hashes
        ).all()


def test_long_word_hash_depends_on_every_byte():
    texts = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert len(set(Words(texts).hashes)) == 100


def test_pack_round_trip_preserves_values_and_dtypes():
    columns = [
        np.array([], np.int64),
        np.zeros(3, np.uint32),
        np.array([-1, 2**40]),
        np.array([0.1, -np.inf]),
        np.array([True, False]),
        np.arange(10, dtype=np.uint16)[::2],
    ]
    for before, after in zip(columns, unpack(pack(columns)), strict=True):
        assert (before.dtype, before.tolist()) == (after.dtype, after.tolist())


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**63 + 1, 2**63, 5, 2**63 + 1, 4], np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert order.tolist() == [4, 2, 1, 0, 3] and sorted_hashes.tolist() == sorted(
        hashes
    )


def test_oversized_element_gets_its_own_slice():
    assert list(slice_by_weight([2, 2, 9, 1, 0], 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


@pytest.mark.parametrize(
    "block_bytes", [500, 5000], ids=["plain parcels", "packed parcels"]
)
def test_block_aggregation_balances_shards_despite_hot_key(documents, block_bytes):
    texts = [random_text(seed, 200) + " hot" * 100 for seed in range(60)]

    def hash_words(batch):
        words = Words(batch)
        return [words.hashes], len(words)

    blocks_df = materialize(
        make_blocks(documents(texts).select(text_bytes()), hash_words, block_bytes)
    )
    shards_df = aggregate(
        blocks_df,
        lambda _, block: (block, [np.ones(len(block[0]), np.int64)]),
        [np.add],
        5,
        lambda _, keys, values: (keys + values, []),
    )
    counts = [unpack(row.payload)[1] for row in shards_df.collect()]
    assert sorted(np.concatenate(counts)) == sorted(
        Counter(" ".join(texts).split()).values()
    )
    assert blocks_df.count() > 10 and max(map(len, counts)) < 1.3 * min(
        map(len, counts)
    )
