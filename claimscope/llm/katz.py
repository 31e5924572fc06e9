"""Language-model scoring with Katz backoff (Katz, 1987).

    P(w | h) = discounted count(h w) / count(h)    if the n-gram h w is in the model
             = weight(h) * P(w | h without its first word)    otherwise

Small counts are Good-Turing discounted, and `weight(h)` redistributes exactly the leftover
probability mass to the words not stored after `h`. If discounting leaves no mass for some `h`, its
count is incremented so that no text has zero probability. The leftover unigram mass is split evenly
over the estimated number of unseen words; giving all of it to each would rank gibberish over prose.

Tokens are runs of non-whitespace bytes with A-Z lowercased, plus one end token per text, which also
serves as the context of a text's first word. The vocabulary, count and weight tables are
hash-partitioned on the full key, so nothing is broadcast and no single task receives every
continuation of a frequent word. The shuffle that aggregates keys also returns the results to the
source blocks, which avoids a separate lookup. The highest-order n-grams, weights and lookups are
processed one first-word key partition at a time to bound shuffle disk usage.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from claimscope.llm.arrays import (
    group_sums,
    group_offsets,
    slice_by_weight,
    sort_hashes,
)
from claimscope.llm.batches import BATCH_BYTES, document_id, text_bytes
from claimscope.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    NUM_KEY_PARTITIONS,
    Columns,
    KeyedRows,
    KeyIndex,
    ShardedTable,
    aggregate,
    aggregate_and_lookup,
    filter_key_partition,
    lookup_keys,
    make_blocks,
    pack,
    get_key_partition,
    compute_shard_count,
    map_with_responses,
)
from claimscope.llm.words import Words
from claimscope.sources.files import exists, read_json, write_json
from claimscope.sources.scratch import (
    materialize,
    parquet_writer,
    workspace,
    write_and_reload,
)

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_NUM_COUNT_BUCKETS = MAX_DISCOUNTED_COUNT + 3
_END_TOKEN_HASH = 0
_SCORING_PASSES = 3
_TOKENS_PER_BATCH = 1 << 14


def compute_good_turing_discounts(counts_of_counts: Sequence[int]) -> list[float]:
    """Compute Katz's discount ratio for each count from 0 to `MAX_DISCOUNTED_COUNT` + 1.

    `counts_of_counts[r]` is the number of n-grams that occur `r` times. A count is not discounted
    if these values are too irregular to give a ratio between 0 and 1, as in a tiny corpus.
    """
    n_r = counts_of_counts
    cutoff = MAX_DISCOUNTED_COUNT + 1
    ratios = [1.0] * (cutoff + 1)
    if n_r[1] > cutoff * n_r[cutoff]:
        correction = cutoff * n_r[cutoff] / n_r[1]
        for count in range(1, cutoff):
            turing_ratio = (
                (count + 1) * n_r[count + 1] / (count * n_r[count]) if n_r[count] else 1
            )
            if correction < turing_ratio < 1:
                ratios[count] = (turing_ratio - correction) / (1 - correction)
    return ratios


def unseen_words(counts_of_counts: Sequence[int]) -> int:
    """Estimate the number of unseen words with Chao's estimator, returning at least 1."""
    singletons, doubletons = counts_of_counts[1:3]
    return max(1, singletons * (singletons - 1) // (2 * (doubletons + 1)))


@dataclass(frozen=True)
class KatzConfig:
    """Settings for counting n-grams of up to `order` words in text blocks of `block_bytes`.

    All n-grams are kept unless `singleton_order` is set, in which case singletons of higher orders
    are pruned. They still count towards all statistics, but their probability mass goes to backoff,
    which gives a smaller, less accurate model.
    """

    order: int = 3
    singleton_order: int | None = None
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.order < 1 or not self.keeps_all(1):
            raise ValueError("order and singleton_order must be at least 1")

    def keeps_all(self, order: int) -> bool:
        """Return whether all n-grams of this order are kept, including singletons."""
        return self.singleton_order is None or order <= self.singleton_order


@dataclass(frozen=True)
class ModelStats:
    """Summary statistics and metadata stored separately from the model's tables."""

    shards: int
    train_tokens: int = 0
    vocabulary_size: int = 0
    unseen_words: int = 1
    freed_tokens: float = 0.0
    discounts: Sequence[Sequence[float]] = ()
    parts: int = NUM_KEY_PARTITIONS

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting to n-gram counts of the given order."""
        return counts * np.take(self.discounts[order - 1], counts, mode="clip")

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given word counts; 0 denotes an unseen word."""
        pseudocount = 0 if self.freed_tokens else 1
        unseen_count = (self.freed_tokens + pseudocount) / self.unseen_words
        adjusted_counts = np.where(counts > 0, self.discounted(1, counts), unseen_count)
        return adjusted_counts / (self.train_tokens + pseudocount)

    def baseline(self, counts: np.ndarray) -> np.ndarray:
        """Return log10 probabilities for the given word counts under additive smoothing."""
        total = self.train_tokens + BASELINE_SMOOTHING * (self.vocabulary_size + 1)
        return np.log10(counts + BASELINE_SMOOTHING) - log10(total)


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored under `path`. Its tables have one block per shard:

    - `vocabulary`: word hash -> word id, starting at 1, with smaller ids for frequent words
    - `counts/order=n`: n word ids -> count
    - `weights/order=n`: a context of n word ids -> pseudocount (0 or 1), log10 backoff weight
    """

    spark: SparkSession
    path: str
    summary: ModelStats

    @classmethod
    def fit(
        cls, docs: DataFrame, path: str, config: KatzConfig = KatzConfig()
    ) -> "KatzModel":
        """Fit a model on all n-grams in `docs` and save it to `path`, which must be unused.

        Null text is treated as empty, and duplicate rows are counted each time. If `docs` is empty,
        the model treats every token as the same unseen word.
        """
        with workspace(docs.sparkSession):
            return cls._learn(docs, lit(True), path, config)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        path: str,
        config: KatzConfig = KatzConfig(),
    ) -> tuple["KatzModel", DataFrame]:
        """Fit on the rows matching `is_training` and score all rows, reading the texts once."""
        model, encoded, top_order_responses = cls._learn(
            docs, is_training, path, config
        )
        keeps_all = config.keeps_all(config.order)
        return model, model._score_encoded(
            encoded, keeps_all=keeps_all, longest=top_order_responses
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a fully fitted model from `path`, raising `ValueError` if there is none."""
        if not exists(spark, f"{path}/summary.json"):
            raise ValueError(f"there is no model at {path}")
        metadata = read_json(spark, f"{path}/summary.json")
        if metadata.get("parts") != NUM_KEY_PARTITIONS:
            raise ValueError(
                f"the model at {path} is sharded in another way; fit it again"
            )
        return cls(spark, path, ModelStats(**metadata))

    def score(self, docs: DataFrame, *, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return one `SCORE_SCHEMA` row per row of `docs`, even for null or duplicate ids.

        `score` is the log10 probability of the whole text, `base_score` is the same under the
        smoothed unigram baseline, and `n_known` is the number of in-vocabulary tokens. Null or
        empty text is scored as just the end token. Other columns are ignored.
        """
        with workspace(self.spark) as persist:
            token_blocks = _build_token_blocks(docs, lit(False), block_bytes)
            replicas = -(-compute_shard_count(token_blocks) // self.summary.shards)
            shards = self.summary.shards
            vocabulary = self._table("vocabulary", 1)
            word_ids = lookup_keys(
                token_blocks, lambda block: block[:1], [vocabulary], shards, replicas
            )
            encoded = persist(self._encode(token_blocks, word_ids), "token-ids")
        return self._score_encoded(encoded, replicas)

    @classmethod
    def _learn(
        cls, docs: DataFrame, is_training: Column, path: str, config: KatzConfig
    ) -> tuple["KatzModel", DataFrame, DataFrame]:
        """Fit and save a model; return it, the encoded `docs` and the highest-order responses."""
        spark, order = docs.sparkSession, config.order
        with workspace(spark) as persist:
            token_blocks = _build_token_blocks(docs, is_training, config.block_bytes)
            model = cls(
                spark,
                path,
                ModelStats(
                    -(-compute_shard_count(token_blocks) // NUM_KEY_PARTITIONS)
                    * NUM_KEY_PARTITIONS
                ),
            )
            word_ids = model._write_vocabulary(token_blocks)
            encoded = persist(model._encode(token_blocks, word_ids), "token-ids")
        top_order_responses = [
            model._count_longest(encoded, config, part)
            for part in _key_partitions_for_order(order)
        ]
        with workspace(spark):
            lower_orders = range(order - 1, 0, -1)
            suffix_responses = {
                n: model._count_shorter(encoded, config, n) for n in lower_orders
            }
            for n in range(1, order + 1):
                model = model._with_discounts(n)
            for n in range(2, order + 1):
                with workspace(spark):
                    model._write_weights(
                        n, suffix_responses[n - 1], config.keeps_all(n)
                    )
        write_json(spark, f"{path}/summary.json", asdict(model.summary))
        return model, encoded, reduce(DataFrame.union, top_order_responses)

    def _score_encoded(
        self,
        encoded: DataFrame,
        replicas: int = 1,
        keeps_all: bool = False,
        longest: DataFrame | None = None,
    ) -> DataFrame:
        """Look up one order at a time, then score in several passes, to bound shuffle disk usage.

        `longest` holds the highest-order lookup responses, if counting has already produced them.
        """
        summary = self.summary
        order = len(self.summary.discounts)

        def compute_scores(_, block, *block_responses):
            return _score_block(summary, block, block_responses[::-1])

        with workspace(self.spark) as persist:
            responses = [
                (
                    self._ask(encoded, order, replicas, keeps_all)
                    if longest is None
                    else longest
                )
            ]
            responses += [
                self._ask(encoded, n, replicas, keeps_all)
                for n in range(order - 1, 0, -1)
            ]
            pass_scores = []
            for pass_idx in range(_SCORING_PASSES):
                in_pass = pmod(xxhash64("address"), lit(_SCORING_PASSES)) == pass_idx
                blocks, *pass_responses = (
                    table.where(in_pass) for table in (encoded, *responses)
                )
                pass_scores.append(
                    persist(
                        map_with_responses(
                            blocks, pass_responses, compute_scores, SCORE_SCHEMA
                        ),
                        "scores",
                    )
                )
        return reduce(DataFrame.union, pass_scores)

    def _table(self, name: str, n_values: int) -> ShardedTable:
        blocks = self.spark.read.schema(BLOCK_SCHEMA).parquet(f"{self.path}/{name}")
        return ShardedTable(blocks, n_values)

    def _counts(self, order: int) -> ShardedTable:
        return self._table(f"counts/order={order}", 1)

    def _weights(self, order: int) -> ShardedTable:
        return self._table(f"weights/order={order}", 2)

    def _only(self, sharded_df: DataFrame, part: int | None) -> DataFrame:
        return (
            sharded_df
            if part is None
            else filter_key_partition(sharded_df, part, self.summary.shards)
        )

    def _write_vocabulary(self, token_blocks: DataFrame) -> DataFrame:
        """Write the training vocabulary and return each block's word ids, with 0 for unknowns."""
        shards = self.summary.shards

        def count_words(_, block):
            hashes, tokens, lengths, train_mask = block[:4]
            counts = np.bincount(
                tokens[np.repeat(train_mask, lengths)], minlength=len(hashes)
            )
            return [hashes], [counts]

        def assign_word_ids(shard, keys, values):
            (hashes,), (counts,) = keys, values
            by_count = np.lexsort((hashes, -counts))[: np.count_nonzero(counts)]
            ids = np.zeros(len(hashes), np.int64)
            ids[by_count] = np.arange(len(by_count)) * shards + shard + 1
            return [hashes[by_count], ids[by_count]], [], [ids]

        vocabulary, responses = aggregate_and_lookup(
            token_blocks, count_words, [np.add], shards, assign_word_ids
        )
        write_and_reload(vocabulary, f"{self.path}/vocabulary")
        return responses

    def _encode(self, token_blocks: DataFrame, word_ids: DataFrame) -> DataFrame:
        """Replace each block's hashes and indexes with word ids, using 0 for unknown words."""
        shards = self.summary.shards

        def encode(address, block, response):
            hashes, tokens, *doc_columns = block
            (ids,) = KeyIndex([hashes], shards).spread(response)
            ids = ids.astype(np.min_scalar_type(ids.max()))
            return [address], [pack([ids[tokens], *doc_columns])], [[len(tokens)]]

        return map_with_responses(token_blocks, [word_ids], encode, BLOCK_SCHEMA)

    def _count_longest(
        self, encoded: DataFrame, config: KatzConfig, part: int | None
    ) -> DataFrame:
        """Count the highest-order n-grams in one key partition and return per-block responses."""

        def emit_occurrences(_, block):
            _, lengths, train_mask = block[:3]
            ends, ngrams = _extract_ngrams(block, config.order, part=part)
            return ngrams, [np.repeat(train_mask, lengths).take(ends).astype(np.int64)]

        return self._add_counts(config, config.order, encoded, emit_occurrences)

    def _count_shorter(
        self, encoded: DataFrame, config: KatzConfig, order: int
    ) -> DataFrame:
        """Count lower-order n-grams and return the suffix counts for the next higher order.

        Every n-gram either starts a text or is the suffix of a longer one, so the higher-order
        counts cover all but the leading n-grams. The texts are only recounted in full if the
        higher order's singletons were pruned.
        """
        is_unpruned = config.keeps_all(order + 1)

        def emit_suffixes(_, block):
            return block[1:-1], [block[-1] if is_unpruned else np.zeros_like(block[-1])]

        def emit_remaining_ngrams(_, block):
            if is_unpruned:
                ngrams = _first_training_ngrams(block, order)
            else:
                _, ngrams = _extract_ngrams(block, order, training_only=True)
            return ngrams, [np.ones(len(ngrams[0]), np.int64)]

        # Even a text's first word is the suffix of a bigram.
        extra_inputs = (
            [] if is_unpruned and order == 1 else [(encoded, emit_remaining_ngrams)]
        )
        return self._add_counts(
            config, order, self._counts(order + 1).blocks, emit_suffixes, extra_inputs
        )

    def _add_counts(
        self,
        config: KatzConfig,
        order: int,
        blocks: DataFrame,
        emit_rows: KeyedRows,
        extra_inputs: Sequence[tuple[DataFrame, KeyedRows]] = (),
    ) -> DataFrame:
        """Append counts for one order and return persisted responses to `blocks` (0 if pruned)."""
        shards = self.summary.shards
        min_count = 1 if config.keeps_all(order) else 2

        def finalize_counts(_, keys, values):
            (counts,) = values
            buckets = np.minimum(counts[counts > 0], _NUM_COUNT_BUCKETS - 1)
            stats = [*np.bincount(buckets, minlength=_NUM_COUNT_BUCKETS), counts.sum()]
            keep_mask = counts >= min_count
            filtered = [column[keep_mask] for column in keys + values]
            return (
                _sort_by_first_word(filtered),
                stats,
                [np.where(keep_mask, counts, 0)],
            )

        with workspace(self.spark) as persist:
            table, responses = aggregate_and_lookup(
                blocks, emit_rows, [np.add], shards, finalize_counts, extra_inputs
            )
            parquet_writer(table).mode("append").parquet(
                f"{self.path}/counts/order={order}"
            )
            return persist(responses, "counts")

    def _with_discounts(self, order: int) -> "KatzModel":
        """Return a copy of the model with discounts for `order` computed from its stored counts."""
        sum_exprs = (F.sum(col("tally")[i]) for i in range(_NUM_COUNT_BUCKETS + 1))
        sums = self._counts(order).blocks.agg(*sum_exprs).first()
        *counts_of_counts, total = (value or 0 for value in sums)
        ratios = compute_good_turing_discounts(counts_of_counts)
        summary = replace(self.summary, discounts=[*self.summary.discounts, ratios])
        if order == 1:
            freed_tokens = sum(
                r * counts_of_counts[r] * (1 - ratio) for r, ratio in enumerate(ratios)
            )
            vocab_stats = sum(counts_of_counts), unseen_words(counts_of_counts)
            summary = ModelStats(
                summary.shards, total, *vocab_stats, freed_tokens, [ratios]
            )
        return replace(self, summary=summary)

    def _write_weights(
        self, order: int, suffix_responses: DataFrame, keeps_all: bool
    ) -> None:
        """Write the backoff weights for this order's contexts, one key partition at a time.

        `suffix_responses` holds the count of each n-gram's suffix.
        Without pruning, a context's count is the sum of its n-gram counts and needs no lookup.
        Each lookup covers all key partitions and finishes before the next starts, to bound shuffle
        disk usage.
        """
        summary = self.summary
        shards = self.summary.shards
        ngrams = self._counts(order).blocks
        context = slice(0, -2)
        suffix = slice(1, -1)
        backoff_context = slice(1, -2)

        def get_backoff_context_keys(block):
            needs_weight = np.zeros(len(block[0]), bool)
            return [*block[backoff_context], needs_weight]

        lookups = []
        if order > 2:
            tables = [self._counts(order - 2), self._weights(order - 2)]
            lookups.append(
                lookup_keys(
                    ngrams,
                    get_backoff_context_keys,
                    tables,
                    shards,
                    last_on_request=True,
                )
            )
        if not keeps_all:
            tables = [self._counts(order - 1)]
            lookups.append(
                lookup_keys(ngrams, lambda block: block[context], tables, shards)
            )
        inputs = [ngrams, suffix_responses, *map(materialize, lookups)]

        def emit_context_stats(_, block, *block_responses):
            """Emit context count, discounted count and lower-order probability by context."""
            (suffix_counts,) = KeyIndex(block[suffix], shards).spread(
                block_responses[0]
            )
            if order == 2:
                lower_order_prob = summary.word_probability(suffix_counts)
            else:
                totals, pseudocounts = KeyIndex(block[backoff_context], shards).spread(
                    block_responses[1][:2]
                )
                lower_order_prob = summary.discounted(order - 1, suffix_counts) / (
                    totals + pseudocounts
                )
            counts = (
                block[-1:]
                if keeps_all
                else KeyIndex(block[context], shards).spread(block_responses[-1])
            )
            return block[context], [
                *counts,
                summary.discounted(order, block[-1]),
                lower_order_prob,
            ]

        def compute_weights(_, contexts, sums):
            totals, discounted, lower_order_prob = sums
            pseudocounts = (discounted >= totals).astype(np.uint8)
            leftover_mass = (totals + pseudocounts - discounted) / (
                totals + pseudocounts
            )
            return (
                _sort_by_first_word(
                    [
                        *contexts,
                        pseudocounts,
                        np.log10(leftover_mass / (1 - lower_order_prob)),
                    ]
                ),
                [],
            )

        reducers = [np.add if keeps_all else np.maximum, np.add, np.add]
        for part in _key_partitions_for_order(order - 1):
            blocks, *responses = (self._only(table, part) for table in inputs)
            weights = aggregate(
                blocks, emit_context_stats, reducers, shards, compute_weights, responses
            )
            weights.write.mode("append").parquet(
                f"{self.path}/weights/order={order - 1}"
            )

    def _ask(
        self, encoded: DataFrame, order: int, replicas: int, keeps_all: bool
    ) -> DataFrame:
        """Look up each block's n-grams of the given order and return the materialized responses.

        An unpruned model (`keeps_all`) needs no backoff weights to score its own training texts.
        """
        shards = self.summary.shards
        is_context = order < len(self.summary.discounts)
        tables = [self._counts(order), *([self._weights(order)] if is_context else [])]

        def lookup_partition(part: int | None) -> DataFrame:
            def get_ngram_keys(block):
                ends, words = _extract_ngrams(block, order, part=part)
                if not is_context:
                    return words
                _, lengths, train_mask = block[:3]
                return [
                    *words,
                    np.repeat(~(train_mask & keeps_all), lengths).take(ends),
                ]

            part_tables = [
                replace(table, blocks=self._only(table.blocks, part))
                for table in tables
            ]
            return materialize(
                lookup_keys(
                    encoded, get_ngram_keys, part_tables, shards, replicas, is_context
                )
            )

        return reduce(
            DataFrame.union, map(lookup_partition, _key_partitions_for_order(order))
        )


def _key_partitions_for_order(order: int) -> Sequence[int | None]:
    """Return the key partitions to process. Unigrams are few enough for a single pass (None)."""
    return range(NUM_KEY_PARTITIONS) if order > 1 else [None]


def _build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize `docs` into blocks of distinct word hashes and token indexes into those hashes.

    Four per-document columns follow: token count, training flag, id, and whether the id is null.
    """

    def tokenize_block(doc_ids, train_mask, texts):
        hashes, lengths = [], []
        for batch in slice_by_weight([len(text) for text in texts], BATCH_BYTES):
            words = Words(texts[batch], lower=True)
            hashes.append(np.insert(words.hashes, words.bounds[1:], _END_TOKEN_HASH))
            lengths.append(words.counts + 1)
        codes, distinct_hashes = pd.factorize(np.concatenate(hashes))
        by_count = np.argsort(-np.bincount(codes), kind="stable")
        tokens = np.argsort(by_count).astype(np.uint32)[codes]
        ids = np.array([doc_id or 0 for doc_id in doc_ids], np.int64)
        is_null = np.array([doc_id is None for doc_id in doc_ids])
        doc_columns = [np.concatenate(lengths), np.array(train_mask), ids, is_null]
        return [distinct_hashes[by_count], tokens, *doc_columns], len(tokens)

    input_df = docs.select(
        document_id(), is_training.eqNullSafe(True).alias("trains"), text_bytes()
    )
    return materialize(make_blocks(input_df, tokenize_block, block_bytes), "tokens")


def _extract_ngrams(
    block: Columns, order: int, training_only: bool = False, part: int | None = None
) -> tuple[np.ndarray, Columns]:
    """Return each n-gram's end position and word ids. Relies on index -1 being an end token."""
    tokens, lengths, train_mask = block[:3]
    is_end = (
        np.repeat(train_mask, lengths) if training_only else np.ones(len(tokens), bool)
    )
    for offset in range(order - 2):
        is_end[group_offsets(lengths)[:-1][lengths > offset] + offset] = False
    if part is not None:
        starts = range(0, len(tokens), _TOKENS_PER_BATCH)
        in_partition = [
            get_key_partition(tokens[start : start + _TOKENS_PER_BATCH]) == part
            for start in starts
        ]
        is_end &= np.roll(np.concatenate(in_partition), order - 1)
    ends = np.flatnonzero(is_end)
    return ends, [tokens.take(ends - lag) for lag in reversed(range(order))]


def _first_training_ngrams(block: Columns, order: int) -> Columns:
    """Return each training text's first n-gram as word ids, starting at the preceding end token."""
    tokens, lengths, train_mask = block[:3]
    starts = group_offsets(lengths)[:-1][train_mask & (lengths >= order - 1)] - 1
    return [tokens.take(starts + offset) for offset in range(order)]


def _sort_by_first_word(table: Columns) -> Columns:
    """Sort a shard's rows by the first column so that it compresses well."""
    sort_idx, _ = sort_hashes(table[0].astype(np.uint64) << 32)
    return [column[sort_idx] for column in table]


def _score_block(
    summary: ModelStats, block: Columns, responses: Sequence[Columns]
) -> tuple:
    tokens, lengths, _, doc_ids, is_null = block

    def align_to_end_positions(order: int) -> Columns:
        ends, ngrams = _extract_ngrams(block, order)
        if len(ends) == 0:
            return [np.zeros(len(tokens), np.uint8)] * 3
        lookup_values = KeyIndex(ngrams, summary.shards).spread(responses[order - 1])
        if len(ends) == len(tokens):
            return lookup_values
        columns = [np.zeros(len(tokens), values.dtype) for values in lookup_values]
        for column, values in zip(columns, lookup_values):
            column[ends] = values
        return columns

    ngram_stats = [
        align_to_end_positions(order) for order in range(1, len(responses) + 1)
    ]
    bounds = group_offsets(lengths)
    word_counts = ngram_stats[0][0]
    base_scores, scores = np.empty((2, len(tokens)))
    for start in range(0, len(tokens), _TOKENS_PER_BATCH):
        positions = np.arange(start, min(start + _TOKENS_PER_BATCH, len(tokens)))
        base_scores[positions] = summary.baseline(word_counts[positions])
        scores[positions] = _log_probability(summary, ngram_stats, positions)
    return (
        pa.array(doc_ids, mask=is_null),
        lengths,
        group_sums(word_counts > 0, bounds),
        group_sums(base_scores, bounds, np.float64),
        group_sums(scores, bounds, np.float64),
    )


def _log_probability(
    summary: ModelStats, ngram_stats: Sequence[Columns], positions: np.ndarray
) -> np.ndarray:
    """Recursively compute the log10 Katz backoff probability of the tokens at `positions`.

    For each order, `ngram_stats` holds the stored values of the n-gram ending at each position.
    """
    order = len(ngram_stats)
    counts = ngram_stats[-1][0][positions]
    if order == 1:
        return np.log10(summary.word_probability(counts))
    totals, pseudocounts, weights = (
        column[positions - 1] for column in ngram_stats[-2]
    )
    in_model = counts > 0
    result = np.empty(len(positions))
    result[in_model] = np.log10(
        summary.discounted(order, counts[in_model]) / (totals + pseudocounts)[in_model]
    )
    result[~in_model] = weights[~in_model] + _log_probability(
        summary, ngram_stats[:-1], positions[~in_model]
    )
    return result
