"""Shuffle-based prefix-filtered join for benchmarks that are too large to broadcast.

The corpus is scanned twice regardless of benchmark size: once to count the benchmark's shingles and
once to find the prefix tokens. A Bloom filter drops other shingles before the shuffles, and only
the few words around each prefix token are shuffled rather than whole documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_set,
    posexplode,
    row_number,
    sort_array,
)

from claimscope.llm.arrays import concat_ranges
from claimscope.llm.batches import to_list_array, map_partitions, rebatch
from claimscope.llm.matching import CANDIDATES_PER_BATCH, MatchConfig
from claimscope.llm.sieve import Sieve
from claimscope.llm.words import Words
from claimscope.operators.joins import lookup
from claimscope.sources.scratch import materialize, workspace

_WINDOW_SCHEMA = "item_id string, window long, passage binary, length int, prefix_size int, shingles array<long>"
_HIT_SCHEMA = (
    "key binary, n_words long, shingle long, place long, first_word long, text binary"
)


def join_windows(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return `key`, `hit_words` and `item_ids` for each text that contains a benchmark window.

    `texts_df` has `key` and `text`, and `items_df` has `item_id` and `text`. Text must be non-null
    binary. Rows with the same key must have the same text and produce a single output row.
    """
    with workspace(texts_df.sparkSession) as persist_result:
        item_windows_df = materialize(
            _build_windows(items_df.distinct(), config), "item-windows"
        )
        windows_df = materialize(
            item_windows_df.drop("item_id").dropDuplicates(["window"]), "windows"
        )
        lengths = windows_df.select("length").distinct().toArrow()["length"].to_numpy()
        widths = np.unique(config.widths(lengths)).tolist()

        prefixes_df = materialize(
            _select_prefix_shingles(windows_df, texts_df, config, widths), "prefixes"
        )
        hits_df = materialize(
            _find_shingle_hits(
                texts_df, Sieve.of(prefixes_df, "shingle"), config, widths
            ),
            "hits",
        )
        candidates_df = (
            lookup(hits_df, prefixes_df, ["shingle"], "inner")
            .withColumn("begin", col("place") - col("offset"))
            .filter("length <= n_words AND begin BETWEEN 0 AND n_words - length")
        )
        matches_df = materialize(
            _verify_candidates(candidates_df, config).distinct(), "occurrences"
        )

        positions_df = matches_df.selectExpr(
            "key", "explode(sequence(begin, begin + length - 1)) AS place"
        )
        # Deduplicate both sides of the join, as a window can repeat within a text or an item.
        matched_windows_df = materialize(
            matches_df.select("key", "window").distinct(), "held-windows"
        )
        item_lookup_df = materialize(
            item_windows_df.select("window", "item_id").distinct(), "origins"
        )
        matched_items_df = lookup(
            matched_windows_df, item_lookup_df, ["window"], "inner"
        )
        combined_df = positions_df.unionByName(
            matched_items_df.select("key", "item_id"), allowMissingColumns=True
        )
        leaks_df = combined_df.groupBy("key").agg(
            sort_array(collect_set("place")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        return persist_result(leaks_df, "leaks")


def _split_into_batches(*columns: np.ndarray) -> zip:
    split_points = range(CANDIDATES_PER_BATCH, len(columns[0]), CANDIDATES_PER_BATCH)
    return zip(*(np.split(column, split_points) for column in columns))


def _extract_passages(
    words: Words, start_indices: np.ndarray, stop_indices: np.ndarray
) -> list[bytes]:
    spans = zip(
        words.starts[start_indices].tolist(), words.ends[stop_indices - 1].tolist()
    )
    return [words.data[start:end] for start, end in spans]


def _build_windows(items_df: DataFrame, config: MatchConfig) -> DataFrame:
    def generate_windows(batches):
        for item_ids, texts in rebatch(batches):
            words = config.words(texts)
            for starts, lengths in _split_into_batches(*words.shingles(config.window)):
                sizes = config.set_sizes(lengths)
                widths = np.repeat(config.widths(lengths), sizes)
                shingles = words.phrase_hashes(concat_ranges(starts, sizes), widths)
                yield (
                    pa.array(item_ids, pa.string()).take(words.owner[starts]),
                    words.phrase_hashes(starts, lengths).view(np.int64),
                    _extract_passages(words, starts, starts + lengths),
                    lengths,
                    config.prefix_sizes(lengths),
                    to_list_array(shingles.view(np.int64), sizes),
                )

    return map_partitions(
        items_df.select("item_id", "text"), generate_windows, _WINDOW_SCHEMA
    )


def _select_prefix_shingles(
    windows_df: DataFrame, texts_df: DataFrame, config: MatchConfig, widths: list[int]
) -> DataFrame:
    """Select each window's shingles that are least frequent in `texts_df`, with their `offset`."""
    tokens_df = windows_df.select("window", "prefix_size", posexplode("shingles"))
    tokens_df = materialize(
        tokens_df.toDF("window", "prefix_size", "offset", "shingle"), "tokens"
    )
    bloom_filter = Sieve.of(tokens_df, "shingle")

    def count_shingles(batches):
        for (batch,) in rebatch(batches):
            words = config.words(batch)
            for width in widths:
                hashes = words.ngrams(width)[1].view(np.int64)
                yield np.unique(hashes[bloom_filter.passes(hashes)], return_counts=True)

    counts_df = map_partitions(
        texts_df.select("text"), count_shingles, "shingle long, n long"
    )
    counts_df = materialize(
        counts_df.groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts"
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    return (
        lookup(tokens_df, counts_df, ["shingle"])
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= prefix_size AND n IS NOT NULL")
        .join(windows_df.select("window", "passage", "length"), "window")
        .select("shingle", "offset", "window", "passage", "length")
    )


def _find_shingle_hits(
    texts_df: DataFrame, bloom_filter: Sieve, config: MatchConfig, widths: list[int]
) -> DataFrame:
    """Return shingles that pass the Bloom filter, with the `text` any enclosing window can span."""

    def find_hits(batches):
        for keys, batch in rebatch(batches):
            words = config.words(batch)
            for width in widths:
                positions, hashes = words.ngrams(width)
                is_hit = bloom_filter.passes(hashes)
                for hit_positions, shingles in _split_into_batches(
                    positions[is_hit], hashes[is_hit].view(np.int64)
                ):
                    text_indices = words.owner[hit_positions]
                    starts = words.bounds[text_indices]
                    ends = words.bounds[text_indices + 1]
                    context_starts = np.maximum(
                        hit_positions - (config.window - width), starts
                    )
                    contexts = _extract_passages(
                        words,
                        context_starts,
                        np.minimum(hit_positions + config.window, ends),
                    )
                    hit_keys = pa.array(keys).take(text_indices)
                    yield hit_keys, ends - starts, shingles, hit_positions - starts, context_starts - starts, contexts

    return map_partitions(texts_df.select("key", "text"), find_hits, _HIT_SCHEMA)


def _verify_candidates(candidates_df: DataFrame, config: MatchConfig) -> DataFrame:
    def filter_matches(batches):
        for *output_values, offsets, passages, contexts in rebatch(batches):
            item_words = config.words(passages)
            context_words = config.words(contexts)
            begins = context_words.bounds[:-1] + offsets
            is_match = config.occurs(
                item_words,
                item_words.bounds[:-1],
                context_words,
                begins,
                item_words.counts,
            )
            yield [pa.array(column).filter(is_match) for column in output_values]

    output_cols = ("key", "window", "begin", "length")
    pairs_df = candidates_df.selectExpr(
        *output_cols, "begin - first_word AS skipped", "passage", "text"
    )
    return map_partitions(
        pairs_df, filter_matches, "key binary, window long, begin int, length int"
    )
