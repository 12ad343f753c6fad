"""Test the backoff automaton against the recursive formula over raw n-gram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.likelihood import score_likelihood
from tests.compare import assert_rows
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, split_words


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.counts = order, Counter()
        for tokens in map(self.tokens, texts):
            for n in range(1, order + 1):
                self.counts.update(
                    tokens[i : i + n] for i in range(len(tokens) - n + 1)
                )
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("begin",)
        ]
        self.total = sum(self.counts[token,] for token in self.vocabulary)

    @staticmethod
    def tokens(text):
        return "begin", *split_words(text, lower=True), "end"

    def chance(self, history, token):
        if not history:
            return (self.counts[token,] + 0.5) / (
                self.total + 0.5 * (len(self.vocabulary) + 1)
            )
        history_count = self.counts[history]
        backoff_prob = self.chance(history[1:], token)
        count = self.counts[*history, token]
        pseudocount = 8 * history_count**0.75
        return (
            (count + pseudocount * backoff_prob) / (history_count + pseudocount)
            if history_count
            else backoff_prob
        )

    def scores(self, text):
        tokens = self.tokens(text)
        transitions = [
            (tokens[max(0, i - self.order + 1) : i], t) for i, t in enumerate(tokens)
        ][1:]
        return (
            len(transitions),
            sum(self.counts[token,] > 0 for _, token in transitions),
            sum(math.log10(self.chance((), token)) for _, token in transitions),
            sum(math.log10(self.chance(*transition)) for transition in transitions),
            self.total,
        )


@pytest.mark.parametrize(
    "order, plan",
    [
        (1, {"block_bytes": 3000}),
        (2, {}),
        (3, {"block_bytes": 1500}),
        (3, {"block_bytes": 1500, "shard_tokens": 1000, "fan_out": 2}),
        (5, {"block_bytes": 3000, "shard_tokens": 700, "fan_out": 4}),
    ],
)
def test_scores_match_reference_regardless_of_partitioning(table, order, plan):
    rng = random.Random(order)
    texts = [
        generate_text(rng, rng.choice([1, 3, 50, 400]), "aAbc", 3) for _ in range(60)
    ]
    docs = list(enumerate([*EDGE_CASE_TEXTS, *texts, *texts[:7], *EDGE_CASE_TEXTS[:3]]))
    docs.append(docs[20])
    model = ReferenceNgramModel([text for n, text in docs if n % 4], order)
    is_training = F.col("doc_id") % 4 != 0
    result_df = score_likelihood(table(DOCS_SCHEMA, *docs), is_training, order, **plan)
    assert_rows(result_df, [(n, n % 4 != 0, *model.scores(text)) for n, text in docs])
    for history in (("begin",), (b"a", b"a"), (b"unseen", b"b")):
        history = history[: order - 1]
        assert sum(
            model.chance(history, t) for t in [*model.vocabulary, None]
        ) == pytest.approx(1)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(table):
    result_df = score_likelihood(
        table(DOCS_SCHEMA, (1, "a b"), (None, None)), F.lit(None).cast("boolean")
    )
    assert_rows(
        result_df, [(1, False, 3, 0, 0.0, 0.0, 0), (None, False, 1, 0, 0.0, 0.0, 0)]
    )
