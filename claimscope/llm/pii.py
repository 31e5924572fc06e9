"""Detect PII without labelled data, using weak supervision (Ratner et al., 2016).

Regex, gazetteer and context labeling functions vote on candidate spans. Expectation-maximisation
(EM) estimates each function's accuracy from votes across the corpus, which converts a span's votes
into a probabilistic label. A classifier trained on those labels makes the final prediction. It also
uses shape and context features, so it can handle spans where the functions abstain or conflict.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from claimscope.llm.arrays import group_sums, group_offsets, sigmoid
from claimscope.llm.batches import (
    add_kernel_columns,
    map_partitions,
    rebatch,
    text_bytes,
)
from claimscope.llm.pii_labelers import (
    CONTEXT_KEYWORDS,
    LABELING_FUNCTIONS,
    Candidate,
    candidates,
)
from claimscope.llm.pii_patterns import Span, base_spans
from claimscope.sources.scratch import materialize

PII_TYPES = tuple(CONTEXT_KEYWORDS)
MAX_EXAMPLES = 100_000
FEATURE_SLOTS = 1 << 18

# Prior accuracy of a labeling function, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20

_SPANS_TYPE = "array<struct<kind:string,start:long,end:long>>"
_MAX_EM_STEPS = 500
_DESCENT_STEPS = 200
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Accuracy per labeling function (excluding abstentions) and class prior per PII type."""

    reliabilities: np.ndarray
    priors: np.ndarray

    @classmethod
    def fit(
        cls, type_ids: np.ndarray, votes: np.ndarray, counts: np.ndarray
    ) -> "LabelModel":
        """Fit the model with EM on the distinct rows of `votes`, weighted by `counts`."""
        model = cls(
            np.full(votes.shape[1], PRIOR_RELIABILITY), np.full(len(PII_TYPES), 0.5)
        )
        n_votes = counts @ (votes != 0)
        type_counts = np.bincount(type_ids, counts, len(PII_TYPES))
        for _ in range(_MAX_EM_STEPS):
            n_positive = counts * sigmoid(model.log_odds(type_ids, votes))
            n_correct = n_positive @ (votes > 0) + (counts - n_positive) @ (votes < 0)
            # A labeling function that does worse than chance is ignored rather than inverted.
            previous = model
            model = cls(
                np.maximum(
                    (n_correct + PRIOR_VOTES * PRIOR_RELIABILITY)
                    / (n_votes + PRIOR_VOTES),
                    0.5,
                ),
                (np.bincount(type_ids, n_positive, len(PII_TYPES)) + PRIOR_VOTES / 2)
                / (type_counts + PRIOR_VOTES),
            )
            if np.allclose(
                previous.log_odds(type_ids, votes), model.log_odds(type_ids, votes)
            ):
                break
        return model

    def log_odds(self, type_ids: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the log odds that each candidate is PII, given its type and votes."""
        return _logit(self.priors)[type_ids] + votes @ _logit(self.reliabilities)


@dataclass(frozen=True)
class PiiDetector:
    """A fitted label model and the weights of the span classifier trained on its labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> "PiiDetector":
        """Fit the label model on every candidate in the corpus, then train the classifier.

        The classifier is trained on at most `max_examples` distinct candidates, sampled by hash.
        """

        def encode_partition(batches):
            for (texts,) in rebatch(batches):
                if rows := [
                    _encode_candidate(c)
                    for text in texts
                    for c in candidates(_decode(text))
                ]:
                    yield list(zip(*rows))

        schema = "kind int, votes array<tinyint>, features array<int>"
        votes_df = materialize(
            map_partitions(docs.select(text_bytes()), encode_partition, schema), "votes"
        )
        # Safe to collect: each PII type has at most 3 ** len(LABELING_FUNCTIONS) vote patterns.
        patterns = (
            votes_df.groupBy("kind", "votes").count().orderBy("kind", "votes").toArrow()
        )
        label_model = LabelModel.fit(
            *_extract_types_and_votes(patterns), patterns["count"].to_numpy()
        )

        examples = (
            votes_df.distinct()
            .orderBy(xxhash64("features"), "features")
            .limit(max_examples)
        )
        examples = examples.toArrow()
        targets = sigmoid(label_model.log_odds(*_extract_types_and_votes(examples)))
        return cls(
            label_model, _train_classifier(examples["features"].to_pylist(), targets)
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `base_spans` and `spans` columns.

        `base_spans` holds the high-confidence matches from `pii_patterns`. `spans` also includes
        the candidates the classifier accepts, added in descending score order and skipping
        overlaps. Both are sorted in `PII_TYPES` order, then by start offset. Results depend only
        on each row's text, and null text yields no spans.
        """

        def find_spans(texts):
            return list(zip(*(self._spans(_decode(text)) for text in texts)))

        return add_kernel_columns(
            docs, find_spans, f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add `redacted`: the text (empty if null) with PII replaced by tags such as [email]."""

        def redact_text(content: bytes) -> str:
            text, parts, cursor = _decode(content), [], 0
            for span in sorted(self._spans(text)[1], key=lambda span: span.start):
                if span.end > cursor:
                    parts += [text[cursor : span.start], f"[{span.kind}]"]
                    cursor = span.end
            return "".join([*parts, text[cursor:]])

        return add_kernel_columns(
            docs, lambda texts: [list(map(redact_text, texts))], "redacted string"
        )

    def _spans(self, text: str) -> tuple[list[Span], list[Span]]:
        base = base_spans(text)
        scored = [
            (self.weights[_encode_candidate(c)[2]].sum(), c.span)
            for c in candidates(text)
        ]
        accepted = [
            span for log_odds, span in sorted(scored, reverse=True) if log_odds > 0
        ]
        spans, is_covered = [], np.zeros(len(text), bool)
        for i, span in enumerate(base + accepted):
            if i < len(base) or not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                spans.append(span)
        return base, sorted(
            spans, key=lambda span: (PII_TYPES.index(span.kind), span.start)
        )


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")


def _logit(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def _encode_candidate(candidate: Candidate) -> tuple[int, list[int], list[int]]:
    """Return a candidate's PII type id, votes and hashed features."""
    pii_type = candidate.span.kind
    votes = [lf(candidate) for lf in LABELING_FUNCTIONS]
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", candidate.value))
    features = [
        pii_type,
        f"{pii_type} shape {shape}",
        f"{pii_type} length {len(candidate.value).bit_length()}",
        *(f"vote {lf_index} {vote}" for lf_index, vote in enumerate(votes) if vote),
        *(f"{pii_type} after {word}" for word in candidate.before),
    ]
    return (
        PII_TYPES.index(pii_type),
        votes,
        [crc32(f.encode()) % FEATURE_SLOTS for f in features],
    )


def _extract_types_and_votes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array(table["votes"].to_pylist(), np.int8).reshape(
        -1, len(LABELING_FUNCTIONS)
    )
    return table["kind"].to_numpy(), votes


def _train_classifier(
    features: Sequence[Sequence[int]], targets: np.ndarray
) -> np.ndarray:
    """Fit L2-regularised logistic regression on probabilistic labels with AdaGrad."""
    sizes = [len(row) for row in features]
    offsets = group_offsets(sizes)
    active_ids, inverse = np.unique(
        np.fromiter(chain.from_iterable(features), int), return_inverse=True
    )
    coefs, grad_sq_sum = np.zeros((2, len(active_ids)))
    for _ in range(_DESCENT_STEPS):
        errors = sigmoid(group_sums(coefs[inverse], offsets, np.float64)) - targets
        gradient = (
            np.bincount(inverse, np.repeat(errors, sizes), len(active_ids))
            + _L2_PENALTY * coefs
        )
        grad_sq_sum += gradient**2
        coefs -= 0.5 * gradient / np.sqrt(grad_sq_sum + 1e-12)
    weights = np.zeros(FEATURE_SLOTS, np.float32)
    weights[active_ids] = coefs
    return weights
