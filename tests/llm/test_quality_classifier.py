"""Test the quality classifier's held-out accuracy on synthetic high- and low-quality text."""

import numpy as np
import pytest
from corpora import EDGE_CASE_TEXTS, random_text
from support import column

from claimscope.llm.arrays import sigmoid
from claimscope.llm.network import Network, fit_temperature
from claimscope.llm.quality_classifier import QualityClassifier
from claimscope.llm.random_indexing import WordVectors

LABEL_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    words = random_text(doc_id, 60).split()
    low_quality = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 15)),
    ]
    return " ".join(words) if doc_id % 2 else low_quality[doc_id % 3]


def test_classifies_held_out_documents_with_capped_training_sample(documents, table):
    texts = [make_document_text(doc_id) for doc_id in range(600)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(400)] + [
        (1, 1),
        (None, 0),
        (401, None),
    ]
    model = QualityClassifier.fit(
        documents(texts), table(LABEL_SCHEMA, labels), max_examples=200
    )
    holdout_df = documents(
        [*texts[400:], *EDGE_CASE_TEXTS], "doc_id long, text string, score int"
    )
    scores = np.array(column(model.score(holdout_df), "score", "doc_id"))
    assert np.mean((scores[:200] >= 0.5) == np.arange(200) % 2) > 0.97
    assert ((0 <= scores) & (scores <= 1)).all() and scores[200] == pytest.approx(
        scores[201]
    )


def test_word_vectors_capture_context_similarity_regardless_of_partitioning(documents):
    texts = [f"a{n} {word} b{n}" for word in ("cat", "dog") for n in range(30)]
    texts += [f"c{n} tax d{n}" for n in range(30)]
    vectors = WordVectors.fit(documents(texts))
    cat, dog, tax = vectors.pool([b"cat", b"dog", b"tax"])[
        :, : 2 * len(vectors.table) : 2
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ tax) < 0.6
    assert (WordVectors.fit(documents(texts).coalesce(1)).table == vectors.table).all()


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = Network.fit(inputs[:2000], labels[:2000])
    assert np.mean((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_default_to_one_half_without_training_data(documents, table):
    model = QualityClassifier.fit(documents([]), table(LABEL_SCHEMA, []))
    assert column(model.score(documents([None, random_text(1, 100_000)])), "score") == [
        0.5,
        0.5,
    ]
    assert model.score(documents([])).count() == 0
