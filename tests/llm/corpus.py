"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "one two three four",
    "12 34 !? --",
    "Élan élan\u00a0ÉLAN \u2003 日本語 🙂 e\u0301",
    "nul\0 nul \0 \0\0 \x1c\x85",
    "again " * 70,
    "x" * 5000 + " " + "x" * 4999 + "y",
)


def generate_text(
    rng: random.Random,
    num_words: int,
    alphabet: str = "abcdefgh",
    max_word_length: int = 5,
) -> str:
    lengths = (rng.randint(1, max_word_length) for _ in range(num_words))
    return " ".join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"w{rng.randrange(3)}"
    return " ".join(words)


def with_ids(
    rng: random.Random, texts: Iterable[str | None]
) -> list[tuple[int, str | None]]:
    """Pair each text with a random 64-bit id that may be negative and is unrelated to row order."""
    return [(rng.randrange(-(2**62), 2**62), text) for text in texts]


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def extract_normalized_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
