"""Tests for the distributed Katz backoff model against an in-memory reference implementation."""

from collections import Counter, defaultdict
from functools import cache
from itertools import product
from math import isfinite, log10

import pytest
from corpora import EDGE_CASE_TEXTS, random_text, split_words
from pyspark.sql.functions import col, lit
from support import records

from claimscope.llm import blocks
from claimscope.llm.katz import (
    KatzConfig,
    KatzModel,
    compute_good_turing_discounts,
    unseen_words,
)
from claimscope.llm.queries import language_model_scores
from claimscope.sources.files import read_json, write_json
from claimscope.sources.tables import table_path

END, UNKNOWN = " end", " unknown"
TRAINING = (
    [random_text(seed, 80, vocabulary=900) for seed in range(60)]
    + EDGE_CASE_TEXTS
    + ["p q r"] * 9
)
UNSEEN = [
    random_text(100, 200, vocabulary=3000),
    "p q x",
    "q r p",
    "never seen " * 9,
    random_text(101, 5000),
]


class ReferenceKatz:
    def __init__(self, texts, order, singleton_order):
        self.order = order
        self.counts = Counter()
        self.after = defaultdict(dict)
        for text in texts:
            for ngram in self.ngrams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.totals = Counter()
        self.unseen = unseen_words([count_of_counts[1, r] for r in range(3)])
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count
            discounts = compute_good_turing_discounts(
                [count_of_counts[len(ngram), r] for r in range(8)]
            )
            if count > 1 or len(ngram) <= singleton_order:
                self.after[ngram[:-1]][ngram[-1]] = count * discounts[min(count, 6)]
        self.backing_off = cache(self.backing_off)

    def ngrams(self, text):
        tokens = (END, *split_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def backing_off(self, context):
        discounted_total = sum(self.after[context].values())
        total = self.totals[context] + (discounted_total >= self.totals[context])
        lower_order_mass = (
            sum(self.chance(context[1:], w) for w in self.after[context])
            if context
            else 0
        )
        return total, (1 - discounted_total / total) / (1 - lower_order_mass)

    def chance(self, context, word):
        total, weight = self.backing_off(context)
        if word in self.after[context]:
            return self.after[context][word] / total
        return (
            weight * self.chance(context[1:], word) if context else weight / self.unseen
        )


@pytest.mark.parametrize("order, singleton_order", [(1, 1), (3, 2), (4, 4)])
def test_scores_match_normalized_reference_model(
    spark, documents, tmp_path, order, singleton_order
):
    reference = ReferenceKatz(TRAINING, order, singleton_order)
    path = str(tmp_path / "model")
    vocabulary = [*reference.after[()], *[UNKNOWN] * reference.unseen]
    smoothed_total = reference.totals[()] + 0.1 * (len(reference.after[()]) + 1)
    for context in [
        (),
        (END,),
        ("w1",),
        ("w1", "w2"),
        ("p", "q"),
        (END, "p", "q"),
        ("x", "w1"),
    ]:
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1, 1e-12)

    texts = TRAINING + UNSEEN
    is_train = col("doc_id") < len(TRAINING)
    config = KatzConfig(order, singleton_order, block_bytes=4000)
    scored_rows = records(
        KatzModel.fit_and_score(documents(texts), is_train, path, config)[1], "doc_id"
    )
    rescored_df = KatzModel.load(spark, path).score(
        documents(texts[:60]), block_bytes=1000
    )
    assert records(rescored_df, "doc_id") == scored_rows[:60]
    for text, row in zip(texts, scored_rows, strict=True):
        counts = [reference.counts[ngram[-1:]] for ngram in reference.ngrams(text)]
        base_score = sum(log10((c + 0.1) / smoothed_total) for c in counts)
        score = sum(
            log10(reference.chance(ngram[:-1], ngram[-1]))
            for ngram in reference.ngrams(text)
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            sum(c > 0 for c in counts),
        )
        assert (row["base_score"], row["score"]) == pytest.approx(
            (base_score, score), 1e-10
        )
    gibberish_score, held_out_score = (
        row["score"] / row["n_tokens"] for row in scored_rows[-2:]
    )
    assert gibberish_score < held_out_score


def test_corpus_scores_include_singleton_trigrams(spark, documents, tmp_path):
    documents(TRAINING).write.parquet(table_path(str(tmp_path), "documents"))
    scored_rows = records(language_model_scores(spark, str(tmp_path)), "doc_id")
    reference = ReferenceKatz(
        [text for text, row in zip(TRAINING, scored_rows) if not row["held_out"]], 3, 3
    )
    for text, row in zip(TRAINING, scored_rows, strict=True):
        score = sum(
            log10(reference.chance(ngram[:-1], ngram[-1]))
            for ngram in reference.ngrams(text)
        )
        assert row["score"] == pytest.approx(score, 1e-10)


def test_good_turing_total_discount_equals_singleton_count():
    count_of_counts = [0, 1000, 300, 140, 80, 50, 35]
    discounts = compute_good_turing_discounts(count_of_counts)
    assert sum(
        r * count_of_counts[r] * (1 - discounts[r]) for r in range(7)
    ) == pytest.approx(count_of_counts[1])
    assert discounts[1] == pytest.approx((0.6 - 0.21) / 0.79) and discounts[6] == 1
    assert compute_good_turing_discounts([0] * 7) == [1] * 7


@pytest.mark.parametrize("training", [[], [None, ""]])
def test_model_trained_without_words_scores_edge_case_rows(
    documents, table, tmp_path, training
):
    model = KatzModel.fit(documents(training), str(tmp_path / "model"))
    rows = [(None, "a b", "x"), (1, None, "x"), (1, None, "x")]
    scored_rows = model.score(
        table("doc_id long, text string, score string", rows)
    ).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in scored_rows) == {
        (None, 3): 1,
        (1, 1): 2,
    }
    assert all(isfinite(row.score) and row.score <= 0 for row in scored_rows)
    assert training or model.score(documents([])).count() == 0


def test_weights_and_lookups_shuffle_one_trigram_partition_at_a_time(
    spark, documents, tmp_path, monkeypatch
):
    path = str(tmp_path / "model")
    shuffled_counts = []
    original_deliver = blocks._deliver

    def deliver_spy(dfs, *args):
        for df in dfs:
            if "tally" in df.columns and any(
                "order=3" in file for file in df.inputFiles()
            ):
                shuffled_counts.append(df.count())
        return original_deliver(dfs, *args)

    monkeypatch.setattr(blocks, "_deliver", deliver_spy)
    model, _ = KatzModel.fit_and_score(documents(TRAINING), lit(True), path)
    assert max(shuffled_counts) == model.summary.shards // 4

    summary = read_json(spark, f"{path}/summary.json")
    del summary["parts"]
    write_json(spark, f"{path}/summary.json", summary)
    with pytest.raises(ValueError, match="fit it again"):
        KatzModel.load(spark, path)


def test_tables_are_not_reshuffled_per_lookup(documents, tmp_path, monkeypatch):
    table_names = ["vocabulary", "counts/order=2", "counts/order=3", "weights/order=1"]
    shuffled_counts = Counter()
    original_deliver = blocks._deliver

    def deliver_spy(dfs, *args):
        for df, name in product(dfs, table_names):
            if "tally" in df.columns and any(
                f"/{name}/" in file for file in df.inputFiles()
            ):
                shuffled_counts[name] += df.count()
        return original_deliver(dfs, *args)

    monkeypatch.setattr(blocks, "_deliver", deliver_spy)
    path = str(tmp_path / "model")
    is_train = col("doc_id") % 10 != 0
    num_shards = KatzModel.fit_and_score(documents(TRAINING), is_train, path)[
        0
    ].summary.shards
    assert [shuffled_counts[name] / num_shards for name in table_names] == [0, 2, 1, 2]


@pytest.mark.parametrize("order, singleton_order", [(2, 1), (3, 3)])
def test_null_duplicate_and_unseen_rows_match_reference_scores(
    table, tmp_path, order, singleton_order
):
    training = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "b"),
        (None, "c a b"),
        (2, None),
        (3, ""),
    ]
    held_out = [
        (None, None),
        (4, "a b d"),
        (4, "a b d"),
        (5, "d"),
        (6, random_text(1, 50)),
    ]
    rows = [(*row, True) for row in training] + [(*row, None) for row in held_out]
    docs = table("doc_id long, text string, trains boolean", rows)
    config = KatzConfig(order, singleton_order, block_bytes=100)
    model, scored_df = KatzModel.fit_and_score(
        docs, col("trains"), str(tmp_path / "model"), config
    )

    reference = ReferenceKatz([text for _, text in training], order, singleton_order)
    expected = Counter(
        (
            doc_id,
            round(
                sum(
                    log10(reference.chance(ngram[:-1], ngram[-1]))
                    for ngram in reference.ngrams(text)
                ),
                8,
            ),
        )
        for doc_id, text, _ in rows
    )
    assert (
        Counter((row.doc_id, round(row.score, 8)) for row in scored_df.collect())
        == expected
    )
    assert model.summary.vocabulary_size == len(reference.after[()])
