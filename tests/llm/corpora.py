"""Synthetic text data for the corpus operator tests."""

import re
from random import Random

SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "ÉCOLE école x y 日本語 \U0001f600\x00z",
    "a " * 300,
    "x" * 5000,
    "line\nline\r\nline\n\n \n \nline",
]


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random text with a Zipf-like word frequency distribution."""
    rng = Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words with unique tokens."""
    words = text.split()
    for position in Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"e{seed}x{position}"
    return " ".join(words)


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = True
) -> list:
    """Tokenize text into words using a regular expression."""
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if lower else text)


def windows(words: list, width: int) -> list[tuple]:
    """Return all sliding windows (n-grams) of `width` words."""
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
