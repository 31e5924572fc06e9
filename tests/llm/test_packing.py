"""Test tokenization against the underlying libraries, and sequence packing with a round trip."""

import base64
import json
import os
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from corpora import EDGE_CASE_TEXTS, random_text
from hypothesis import given, settings
from hypothesis import strategies as st
from support import get_physical_plan

from claimscope.llm.packing import (
    as_matrix,
    best_fit_decreasing,
    pack_documents,
    write_packed,
)
from claimscope.llm.tokenization import SPLIT_PATTERN, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def plain_encode(vocabulary):
    lines = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return model.encode_ordinary


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_decreasing_matches_linear_search(sizes):
    free_space = []
    for size in sorted(sizes, reverse=True):
        if candidates := [space for space in free_space if space >= size]:
            free_space[free_space.index(min(candidates))] -= size
        else:
            free_space.append(16 - size)
    bins = best_fit_decreasing(np.array(sizes, np.int64), 16)
    assert sorted(16 - np.bincount(bins, sizes)) == sorted(free_space)


def test_encoding_deduplicated_words_preserves_token_ids(vocabulary, plain_encode):
    rng = Random(0)
    parts = [
        " ",
        " ",
        "\n",
        " ",
        "　",
        "\x1c",
        "a",
        "'s",
        "à",
        "7",
        "!",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)]
    for batch in (texts, [""]):
        ids, sizes = vocabulary.encoder()([text.encode() for text in batch])
        actual = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert actual == list(map(plain_encode, batch))


def test_very_long_runs_are_encoded_without_truncation(vocabulary, plain_encode):
    long_word = "ab!\n" * 50_000
    spaces = "a" + " " * 1_200_000 + "b"
    ids, sizes = vocabulary.encoder()([long_word.encode(), spaces.encode()])
    assert ids[: sizes[0]].tolist() == plain_encode(long_word)
    assert sizes[1] == 1_200_001 and ids[-1:].tolist() == plain_encode(" b")


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 50256), ("piece_bpe_32k.model", 2)]
)
def test_other_vocabularies_encode_eos_markers_as_plain_text(name, end_id):
    vocabulary = Vocabulary.load(f"{os.environ['TOKENIZER_DIR']}/{name}")
    ids, sizes = vocabulary.encoder()([b"one <|endoftext|> </s>", b""])
    assert (
        vocabulary.end_id == end_id
        and end_id not in ids
        and sizes.tolist() == [len(ids), 0]
    )


def test_write_packed_round_trips_all_tokens(
    documents, vocabulary, plain_encode, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 5000),
        *(random_text(seed, seed % 40) for seed in range(300)),
    ]
    write_packed(documents(texts), str(tmp_path / "packed"), vocabulary, 128)
    layout = json.loads((tmp_path / "packed/_layout.json").read_text())
    packed = pq.read_table(tmp_path / "packed")
    ids, positions = (
        as_matrix(packed, name, layout) for name in ("input_ids", "position_ids")
    )

    segments = defaultdict(dict)
    for row_idx, row in enumerate(packed.to_pylist()):
        bounds = row["cu_seqlens"]
        assert (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (ids[row_idx, bounds[-1] :] == layout["end_id"]).all()
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert positions[row_idx, start:end].tolist() == list(range(end - start))
            segments[doc_id][offset] = ids[row_idx, start:end].tolist()
    for doc_id, text in enumerate(texts):
        tokens = [*plain_encode(text or ""), layout["end_id"]]
        assert segments[doc_id] == {
            i: tokens[i : i + 128] for i in range(0, len(tokens), 128)
        }
    assert sum(packed["n_tokens"].to_pylist()) > 0.97 * ids.size


def test_packs_edge_case_rows_without_shuffle(documents, table, vocabulary):
    rows = [(None, "a", 0), (1, None, 0), (1, None, 0)]
    docs_df = table("doc_id long, text string, n_tokens int", rows).coalesce(1)
    packed_df = pack_documents(docs_df, vocabulary, 8)
    assert [(row.doc_ids, row.cu_seqlens) for row in packed_df.collect()] == [
        ([None, 1, 1], [0, 2, 3, 4])
    ]
    assert "Exchange" not in get_physical_plan(packed_df)
    assert pack_documents(docs_df, vocabulary, 8, pool_bytes=1).count() == 3
    assert pack_documents(documents([]), vocabulary).count() == 0
