"""Test token counts from the two-tier lookup against each tokenizer's own library."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from forecourt.llm import token_counts
from forecourt.llm.token_counts import Vocabulary, count_tokens, build_token_count_table
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS

# Synthetic fragments that exercise edge cases in normalizers and pre-tokenizers.
TEXT_FRAGMENTS = (
    *"the The ing word's 'll ' 12 . , ... ΟΔΟΣ İ ß é e 日本 🙂".split(" "),
    *"\u0301 \u2581 \0 \x1c \x85".split(" "),
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "</s>",
        "\u00a0",
        "\u2003",
        "\u3000",
    ),
    *("\n", "\t", "\r\n", "\v", "\f", "  ", *" " * 12),
)


def make_reference_counter(vocabulary: Vocabulary):
    if vocabulary.suffix == ".model":
        processor = SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_buffer(vocabulary.content)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_library_with_full_or_empty_lookup_table(table, name):
    rng = random.Random(1)
    vocabulary = Vocabulary.read(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n % 60)) for n in range(1500)),
    ]
    docs = table(DOCS_SCHEMA, *enumerate(texts)).coalesce(2)
    reference_counter = make_reference_counter(vocabulary)
    expected = [
        (n, text, reference_counter(text or "")) for n, text in enumerate(texts)
    ]
    for lookup in (None, build_token_count_table(docs, vocabulary, max_entries=0)):
        result_df = count_tokens(docs, vocabulary, lookup)
        assert_rows(result_df, expected)
        assert "Exchange" not in get_query_plan(result_df)


def test_cache_overflow_does_not_change_token_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_ENTRIES", 3)
    encoder = token_counts._Encoder(Vocabulary.read("word_bpe_49k.json"))
    rng = random.Random(2)
    for _ in range(50):
        fragments = [
            fragment.encode() for fragment in rng.choices(TEXT_FRAGMENTS[:12], k=3)
        ]
        assert encoder.measure_cached(fragments) == encoder.measure(fragments)


def test_rejects_tokenizer_that_crosses_word_boundaries(table):
    tokenizer_json = (
        Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str().encode()
    )
    with pytest.raises(ValueError, match="across words"):
        count_tokens(table(DOCS_SCHEMA), Vocabulary(".json", tokenizer_json))
