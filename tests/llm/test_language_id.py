"""Tests for language identification, using held-out accuracy on synthetic languages."""

from random import Random

import numpy as np
import pytest
from support import records

from claimscope.llm.language_id import LanguageFilter

ALPHABETS = ["abcdefghijklmnop"] * 9 + ["абвгдежзиклмноп", "日本語中文字漢書言葉"]


def make_document(language_id: int, seed: int, words: int = 40) -> dict:
    language_rng = Random(language_id)
    doc_rng = Random(seed)
    syllables = [
        "".join(language_rng.choices(ALPHABETS[language_id], k=3)) for _ in range(25)
    ]
    text = " ".join("".join(doc_rng.choices(syllables, k=3)) for _ in range(words))
    return {"doc_id": seed, "text": text, "lang": f"l{language_id}"}


TRAINING = [make_document(seed % 11, seed) for seed in range(220)]
HELD_OUT = [make_document(seed % 11, seed, words=12) for seed in range(1000, 1110)]


@pytest.fixture(scope="module")
def languages(documents):
    edge_cases = [
        {"text": None, "lang": "mute"},
        {"text": "unlabelled"},
        make_document(0, 1) | {"lang": "l1"},
    ]
    return LanguageFilter.fit(documents(TRAINING + edge_cases))


def test_distinguishes_more_languages_than_fit_in_one_byte_mask(documents, languages):
    uppercased = [row | {"text": row["text"].upper()} for row in HELD_OUT]
    rows = records(
        languages.predict(
            documents([*HELD_OUT, *uppercased, make_document(3, 0, 100_000)])
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1 for row in rows
    )
    assert (
        len(languages.languages) == 11 and languages.false_positive_rates().max() < 0.02
    )


def test_saturated_filter_false_positives_do_not_dominate_predictions(documents):
    noise = "".join(Random(0).choices("qrstuvwxyz ", k=20_000))
    model = LanguageFilter.fit(
        documents([*TRAINING, {"text": noise, "lang": "big"}]), 1 << 15
    )
    assert model.masks.nbytes <= 1 << 15 and model.false_positive_rates().max() > 0.6
    rows = records(model.predict(documents(HELD_OUT)))
    assert np.mean([row["lang_pred"] == row["lang"] for row in rows]) > 0.95


def test_texts_without_letters_are_undetermined(table, languages):
    rows = [
        (None, text, "x")
        for text in (None, "", "12 ² _ ?", "\U0001f600", "\U0001f600", "ß")
    ]
    predictions = records(
        languages.predict(table("doc_id long, text string, score string", rows))
    )
    assert [(row["lang_pred"], row["score"]) for row in predictions[:-1]] == [
        ("und", 0)
    ] * 5
    assert predictions[-1]["lang_pred"] in languages.languages


def test_empty_tables(documents, languages):
    assert languages.predict(documents([])).count() == 0
    assert (
        LanguageFilter.fit(documents([])).predict(documents(["a"])).first().lang_pred
        == "und"
    )
