"""Test the language and toxicity classifiers on held-out rows. Texts and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import language, toxicity
from forecourt.llm.arrays import mix64
from tests.llm.corpus import DOCS_SCHEMA, generate_text

LABELLED_SCHEMA = f"{DOCS_SCHEMA}, lang string"
TOXIC_WORDS = ("snorgle", "blathersop", "quimbix")


def test_identifies_more_than_eight_languages_despite_label_noise(table):
    rng = random.Random(1)
    alphabets = {
        f"l{n}": "abcdefghijklmnopqrαβγδ"[2 * n : 2 * n + 4] for n in range(10)
    }
    true_labels = rng.choices(list(alphabets), k=500)
    texts = [generate_text(rng, 40, alphabets[lang]) for lang in true_labels]
    noisy_labels = [
        lang if n % 40 else rng.choice([None, "l0"])
        for n, lang in enumerate(true_labels)
    ]
    docs = table(LABELLED_SCHEMA, *zip(range(500), texts, noisy_labels))
    model = language.fit_language_filter(docs.filter("doc_id < 400"))
    test_df = docs.filter("doc_id >= 400").select(
        "doc_id", F.upper("text").alias("text")
    )
    predictions = language.identify_language(test_df, model).collect()
    assert all(
        row.lang_pred == true_labels[row.doc_id] and 0.5 < row.score <= 1
        for row in predictions
    )

    edge_cases_df = table(
        DOCS_SCHEMA, (1, None), (2, ""), (3, "12 ! 🙂"), (4, "язык"), (5, texts[0])
    )
    predictions = sorted(language.identify_language(edge_cases_df, model).collect())
    assert [row[2:] for row in predictions[:3]] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred in alphabets and predictions[3].score < 0.3
    assert [
        row.doc_id for row in language.drop_unidentified(edge_cases_df, model).collect()
    ] == [5]


def test_coverage_corrects_for_false_positives_in_overloaded_filter():
    model = language.LanguageFilter.build(["crowded"], [mix64(np.arange(900_000))])
    coverage, _ = model.coverage(
        [generate_text(random.Random(2), 5000, "abcdefghijklmnopqrst").encode()]
    )
    assert model.false_positive_rates[0] > 0.3 and abs(coverage[0, 0]) < 0.05


def test_exceeding_max_languages_raises_instead_of_truncating(table):
    docs = table(LABELLED_SCHEMA, (1, "a", "x"), (2, "b", "y"))
    with pytest.raises(ValueError, match="max_languages"):
        language.fit_language_filter(docs, max_languages=1)


def test_toxicity_model_learns_from_labels_and_handles_obfuscation(table):
    rng = random.Random(3)

    def make_text(is_toxic: bool) -> str:
        keyword = rng.choice(TOXIC_WORDS) if is_toxic else "fine"
        return f"{generate_text(rng, rng.randint(1, 80))} {keyword} {generate_text(rng, rng.randint(1, 80))}"

    docs = table(DOCS_SCHEMA, *((n, make_text(n % 5 == 0)) for n in range(800)))
    labels = [
        *((n, int(n % 5 == 0)) for n in range(600)),
        (5, 0),
        (None, 1),
        (601, None),
        (-1, 1),
    ]
    model = toxicity.fit_toxicity(
        docs, table("doc_id bigint, toxic int", *labels), rounds=4
    )
    obfuscated_rows = [
        (1000, "SN0RGL3!!"),
        (1005, f"{generate_text(rng, 30_000)} quimbixes"),
        (1001, None),
    ]
    test_df = docs.filter("doc_id >= 600").union(table(DOCS_SCHEMA, *obfuscated_rows))
    scores = toxicity.score_toxicity(test_df, model).collect()
    assert len(scores) == 203 and all(0 <= row.score <= 1 for row in scores)
    assert all((row.score >= 0.7) == (row.doc_id % 5 == 0) for row in scores)

    texts = [b"snorgle", b"YOU sn0rgle!", b"you a b c d e snorgle 42", b""]
    features = toxicity.extract_text_features(
        texts, model.lexicon, np.full(4, toxicity.NUM_FOLDS)
    )
    assert (features["aimed_at_reader"] > 0).tolist() == [False, True, False, False]
    assert features["density_0.8"].tolist() == [1, 1 / 2, 1 / 8, 0]
    assert features["obfuscated"].tolist() == [0, 1 / 2, 0, 0]
    assert (features["capitals"][1], features["exclamations"][1]) == (3 / 12, 1 / 12)


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)])
def test_toxicity_falls_back_to_base_rate_without_both_classes(table, labels, score):
    docs = table(DOCS_SCHEMA, (1, "a"), (2, None))
    model = toxicity.fit_toxicity(docs, table("doc_id bigint, toxic int", *labels))
    assert [row.score for row in toxicity.score_toxicity(docs, model).collect()] == [
        score
    ] * 2
