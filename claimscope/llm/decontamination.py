"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of positional word shingles. A document span that contains
`k` of a window's `m` shingles must contain at least one of any `m - k + 1` of them. Only that many
are therefore joined with the documents' shingles: the rarest in the corpus, which form the window's
prefix. Each match determines a candidate alignment. The candidate is dropped if the document is too
short or the window would cross its boundaries, and is otherwise verified word by word.

A benchmark of at most `INDEX_BYTES` is indexed and sent to the executors, so the documents are
never shuffled. Larger benchmarks use `window_join`, which gives the same results.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, sha2, size, struct, unhex

from claimscope.llm.arrays import group_offsets, concat_ranges, slice_by_weight
from claimscope.llm.batches import (
    ROW_BYTES,
    add_kernel_columns,
    to_list_array,
    map_partitions,
    rebatch,
    text_bytes,
)
from claimscope.llm.matching import CANDIDATES_PER_BATCH, MatchConfig
from claimscope.llm.window_join import join_windows
from claimscope.llm.words import Words
from claimscope.operators.joins import lookup

CONTAMINATION_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
INDEX_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add the `CONTAMINATION_SCHEMA` columns to `docs`, replacing any with the same names.

    `hit_words` holds the zero-based positions of words covered by a matching window from
    `benchmark` (`item_id`, `text`), and `item_ids` holds the sorted ids of the matching items.
    Matching depends only on a row's text, so null and duplicate ids are safe. Null text has no
    words. Items with a null id contribute to `hit_words` but not `item_ids`; duplicate items count
    once.
    """
    items = benchmark.select(col("item_id").cast("string"), text_bytes())
    if (items.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0) <= index_bytes:
        index = _WindowIndex(items.toArrow(), config).with_prefixes(docs)
        return add_kernel_columns(docs, index.probe, CONTAMINATION_SCHEMA)

    join_key = unhex(sha2(text_bytes(), 256)).alias("key")
    matches = join_windows(docs.select(join_key, text_bytes()), items, config)
    joined = lookup(docs.select(struct("*").alias("row"), join_key), matches, ["key"])
    joined = joined.withColumn("text", col("row.text"))
    with_counts = add_kernel_columns(
        joined, lambda texts: [config.words(texts).counts], "n_words long"
    )
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    passthrough = col("row").dropFields("n_words", "hit_words", "item_ids")
    return with_counts.withColumn("row", passthrough).select(
        "row.*", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `find_contamination` finds no match."""
    annotated = find_contamination(
        docs.select(struct("*").alias("row"), "text"), benchmark, config
    )
    return annotated.where(size("hit_words") == 0).select("row.*")


class _WindowIndex:
    """In-memory index of a small benchmark's distinct windows and their source items."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        self.matching = config
        self.words = words = config.words(items["text"].to_pylist())
        positions, lengths = words.shingles(config.window)
        _, first_idx, window, window_counts = np.unique(
            words.phrase_hashes(positions, lengths),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        self.start = positions[first_idx]
        self.length = lengths[first_idx]

        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_idx = pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        self.items = item_idx[words.owner[positions]][np.argsort(window, kind="stable")]
        self.first_item = group_offsets(window_counts)
        self.n_items = window_counts

        positions, widths = words.shingles(config.shingle)
        self.widths = np.unique(widths).tolist()
        self.shingle_at = np.zeros(len(words), np.int64)
        self.shingle_at[positions], shingles = pd.factorize(
            words.phrase_hashes(positions, widths)
        )
        self.shingles = pd.Index(shingles)

    def with_prefixes(self, docs: DataFrame) -> "_WindowIndex":
        """Count shingles in all `docs` and build an inverted index of prefix shingle to windows."""
        frequency_rank = np.argsort(
            np.argsort(self._corpus_counts(docs), kind="stable")
        )
        positions = np.arange(self.matching.window)
        lengths = self.length[:, None]
        shingles = self.shingle_at.take(self.start[:, None] + positions, mode="clip")
        ranks = np.where(
            positions < self.matching.set_sizes(lengths),
            frequency_rank[shingles],
            len(frequency_rank),
        )
        window, prefix_idx = np.nonzero(positions < self.matching.prefix_sizes(lengths))
        offset = np.argsort(ranks, axis=1, kind="stable")[window, prefix_idx]

        tokens = shingles[window, offset]
        by_token = np.argsort(tokens, kind="stable")
        self.entry_window, self.entry_offset = window[by_token], offset[by_token]
        self.n_entries = np.bincount(tokens, minlength=len(frequency_rank))
        self.first_entry = group_offsets(self.n_entries)
        return self

    def probe(self, texts: list[bytes]) -> tuple:
        """Compute the `CONTAMINATION_SCHEMA` columns for a batch of texts."""
        words = self.matching.words(texts)
        is_hit = np.zeros(len(words), bool)
        matches = [np.zeros((0, 2), np.int64)]
        for window, match_start in self._candidates(words):
            window_start = self.start[window]
            length = self.length[window]
            is_match = self.matching.occurs(
                self.words, window_start, words, match_start, length
            )
            window = window[is_match]
            match_start = match_start[is_match]
            is_hit[concat_ranges(match_start, self.length[window])] = True
            matches.append(
                np.unique(np.column_stack([words.owner[match_start], window]), axis=0)
            )

        text_idx, window = np.concatenate(matches).T
        item_idx = self.items[
            concat_ranges(self.first_item[window], self.n_items[window])
        ]
        pairs = np.column_stack([np.repeat(text_idx, self.n_items[window]), item_idx])
        text_idx, item_idx = np.unique(pairs[item_idx >= 0], axis=0).T
        hits = np.flatnonzero(is_hit)
        hit_text_idx = words.owner[hits]
        return (
            words.counts,
            to_list_array(
                hits - words.bounds[hit_text_idx],
                np.bincount(hit_text_idx, minlength=len(texts)),
            ),
            to_list_array(
                self.item_ids.take(item_idx),
                np.bincount(text_idx, minlength=len(texts)),
            ),
        )

    def _shared_shingles(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and ids of the benchmark shingles that occur in `words`."""
        for width in self.widths:
            positions, hashes = words.ngrams(width)
            shingles = self.shingles.get_indexer(hashes)
            yield positions[shingles >= 0], shingles[shingles >= 0]

    def _corpus_counts(self, docs: DataFrame) -> np.ndarray:
        def count_shingles(batches):
            counts = np.zeros(len(self.shingles), np.int64)
            for (texts,) in rebatch(batches):
                for _, shingles in self._shared_shingles(self.matching.words(texts)):
                    np.add.at(counts, shingles, 1)
            yield np.flatnonzero(counts), counts[counts > 0]

        partial_counts = map_partitions(
            docs.select(text_bytes()), count_shingles, "shingle long, n long"
        )
        totals = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(len(self.shingles), np.int64)
        counts[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
        return counts

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the windows and start positions of prefix matches that fit within their text."""
        for positions, tokens in self._shared_shingles(words):
            sizes = self.n_entries[tokens]
            for batch in slice_by_weight(sizes, CANDIDATES_PER_BATCH):
                entry = concat_ranges(self.first_entry[tokens[batch]], sizes[batch])
                position = np.repeat(positions[batch], sizes[batch])
                window = self.entry_window[entry]
                text_idx = words.owner[position]
                match_start = position - self.entry_offset[entry]
                max_offset = words.counts[text_idx] - self.length[window]
                offset = match_start - words.bounds[text_idx]
                in_bounds = (max_offset >= 0) & (offset >= 0) & (offset <= max_offset)
                yield window[in_bounds], match_start[in_bounds]
