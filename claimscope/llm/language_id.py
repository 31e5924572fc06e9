"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its n-grams. All filters use the same hash functions and are
interleaved, so each slot holds one bit per language. The bitwise AND of an n-gram's slots gives a
bitmask of the languages that contain it. The predicted language is the one with the most hits,
after correcting for its filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, col, count, desc

from claimscope.llm.arrays import GOLDEN_RATIO_64, mix, group_indices
from claimscope.llm.batches import (
    add_kernel_columns,
    map_partitions,
    rebatch,
    text_bytes,
)
from claimscope.sources.scratch import materialize

UNDETERMINED = "und"
NGRAM_LENGTHS = (1, 3, 5)
NUM_PROBES = 3
SLOTS_PER_NGRAM = 12
MAX_FILTER_BYTES = 64 << 20
MAX_LANGUAGES = 4096

# In a large corpus, nearly every n-gram appears in every language. An n-gram is therefore added to
# a filter only if its frequency is at least this fraction of its highest frequency in any language.
MIN_RELATIVE_FREQUENCY = 0.25

_ROWS_BEFORE_MERGE = 1 << 21


@dataclass(frozen=True)
class LanguageFilter:
    """Bloom filters for `languages` (most training data first), packed eight per `masks` row."""

    languages: Sequence[str]
    masks: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, max_bytes: int = MAX_FILTER_BYTES
    ) -> "LanguageFilter":
        """Train on the `text` of all rows with a non-null `lang`, including duplicate rows.

        The filters use at most `max_bytes`. N-grams beyond that capacity are still inserted and
        only increase the false positive rate, which predictions correct for.
        """
        labelled = docs.select(col("lang").cast("string"), text_bytes()).dropna()
        counts = map_partitions(
            labelled, _count_ngrams, "lang string, ngram long, n long"
        )
        counts = materialize(
            counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n")), "ngrams"
        )
        totals = counts.groupBy("lang").agg(
            F.sum("n").alias("total"), count("*").alias("kinds")
        )
        lang_stats = (
            totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_stats) > MAX_LANGUAGES:
            raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")

        languages = [row.lang for row in lang_stats]
        n_rows = max(1, -(-len(lang_stats) // 8))
        target_slots = (
            2 * SLOTS_PER_NGRAM * max((row.kinds for row in lang_stats), default=1)
        )
        n_slots = 1 << max(3, min(target_slots, max_bytes // n_rows).bit_length() - 1)
        freq = col("n") / col("total")
        lang_ngrams = (
            counts.join(broadcast(totals), "lang")
            .withColumn(
                "relative_use", freq / F.max(freq).over(Window.partitionBy("ngram"))
            )
            .filter(col("relative_use") >= MIN_RELATIVE_FREQUENCY)
        )
        return cls(languages, _build_masks(lang_ngrams, languages, n_rows, n_slots))

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        fill_ratios = [
            np.mean(self.masks[i // 8] >> i % 8 & 1) for i in range(len(self.languages))
        ]
        return np.array(fill_ratios) ** NUM_PROBES

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, replacing any existing columns with those names.

        The score is the estimated fraction of the text's n-grams found in the predicted language.
        Ties go to the language with more training data. Null texts and texts without letters get
        'und' with score 0, as do all texts if the model has no languages. Predictions depend only
        on each row's text.
        """
        fp_rates = self.false_positive_rates()
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts):
            if not self.languages:
                return [UNDETERMINED] * len(texts), np.zeros(len(texts))
            hits, n_ngrams = self._count_hits(texts)
            scores = (hits / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / (
                1 - fp_rates + 1e-12
            )
            best_idx = np.where(
                n_ngrams > 0, scores.clip(0).argmax(axis=1), len(self.languages)
            )
            return labels.take(best_idx), scores.max(axis=1).clip(0, 1)

        return add_kernel_columns(docs, predict_batch, "lang_pred string, score double")

    def _count_hits(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's filter hits per language and its total n-gram count."""
        mask_counts = np.zeros((len(self.masks), len(texts) * 256), np.int64)
        for text_idx, hashes in _hash_ngrams(texts):
            slots = _slots(hashes, self.masks.shape[1])
            for counts, row in zip(mask_counts, self.masks):
                masks = np.bitwise_and.reduce([row.take(probe) for probe in slots])
                counts += np.bincount(text_idx << 8 | masks, minlength=len(counts))
        mask_counts = mask_counts.reshape(len(self.masks), len(texts), 256)
        mask_bits = np.arange(256)[:, None] >> np.arange(8) & 1
        hits = np.hstack(mask_counts @ mask_bits)
        return hits[:, : len(self.languages)], mask_counts[0].sum(axis=1)


def _hash_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) of the lowercased words for each n-gram length.

    A word is a run of letters. Its n-grams may include the word boundary on either side.
    """
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letter_lookup = np.bincount(codes).astype(np.uint64)
    for code in np.flatnonzero(letter_lookup):
        letter_lookup[code] = code if chr(code).isalpha() else 0
    codes = letter_lookup.take(codes)
    text_idx = group_indices(np.array([len(text) for text in padded]))
    is_letter = codes > 0

    hashes = codes
    is_valid = is_letter
    within_word = np.ones(len(codes), bool)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        if length in NGRAM_LENGTHS:
            starts = np.flatnonzero(is_valid)
            yield text_idx.take(starts), hashes.take(
                starts
            ) * GOLDEN_RATIO_64 + np.uint64(length)
        hashes = hashes[:-1] * GOLDEN_RATIO_64 + codes[length:]
        ends_in_letter = is_letter[length:]
        is_valid = within_word[:-1] if length > 1 else is_letter[:-1] | ends_in_letter
        within_word = within_word[:-1] & ends_in_letter


def _slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    """Return `NUM_PROBES` slots per n-gram by double hashing. `n_slots` must be a power of two."""
    base, step = mix(hashes).view(np.uint32).reshape(-1, 2).T
    return [
        (base + np.uint32(probe) * (step | 1)) & (n_slots - 1)
        for probe in range(NUM_PROBES)
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield a partition's n-gram counts by language, partially aggregated in bounded memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["lang", "ngram"], use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer: list[pa.Table] = []
    for langs, texts in rebatch(batches):
        for lang in set(langs):
            for _, hashes in _hash_ngrams(
                [text for tag, text in zip(langs, texts) if tag == lang]
            ):
                ngrams, counts = (
                    pa.array(hashes.view(np.int64)).value_counts().flatten()
                )
                columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                buffer.append(pa.table(columns, names=["lang", "ngram", "n"]))
        if sum(map(len, buffer)) > _ROWS_BEFORE_MERGE:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _ROWS_BEFORE_MERGE:
                yield from (batch.columns for batch in buffer.pop().to_batches())
    if buffer:
        yield from (batch.columns for batch in merge_counts(buffer).to_batches())


def _build_masks(
    lang_ngrams: DataFrame, languages: Sequence[str], n_rows: int, n_slots: int
) -> np.ndarray:
    """Build the filters from (`lang`, `ngram`) rows, collecting only non-zero 64-bit words."""
    lang_to_idx = {language: i for i, language in enumerate(languages)}

    def encode_bits(batches):
        for batch in batches:
            lang_idx = np.array(
                [lang_to_idx[lang] for lang in batch["lang"].to_pylist()], np.int64
            )
            for slot in _slots(batch["ngram"].to_numpy(), n_slots):
                bit_idx = 8 * (lang_idx // 8 * n_slots + slot) + lang_idx % 8
                yield bit_idx // 64, np.int64(1) << bit_idx % 64

    words = map_partitions(
        lang_ngrams.select("lang", "ngram"), encode_bits, "word int, bits long"
    )
    nonzero_words = words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    masks = np.zeros(n_rows * n_slots // 8, "<i8")
    masks[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return masks.view(np.uint8).reshape(n_rows, n_slots)
