"""Test all operators and stages on empty input, nulls, duplicates, long text and name conflicts."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from forecourt.llm.chat import format_chats, make_part
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.embeddings import find_similar_vectors
from forecourt.llm.language import fit_language_filter, identify_language
from forecourt.llm.likelihood import score_likelihood
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.queries import VOCABULARY_FILE, rotating_weights
from forecourt.llm.substrings import remove_repeats
from forecourt.llm.token_counts import Vocabulary, count_tokens
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.words import word_count
from forecourt.sources.tables import create_literal_df
from tests.llm.corpus import DOCS_SCHEMA, generate_text

CONFLICTING_COLUMNS = (
    "row score features probability label fold copies copy target n_words contaminated key node"
    " component group cell shard block count draw kept lang_pred n_tokens offset _salt a.b`c"
).split()
LONG_TEXT = generate_text(random.Random(1), 300_000)
ROWS = [
    (1, LONG_TEXT, "en", "a"),
    (2, LONG_TEXT, "en", None),
    *[(3, "abc def fade", None, "a")] * 2,
    (4, "bad egg", "en", "b"),
    (4, "a cab", "en", "b"),
    (5, None, "en", "b"),
    (6, "", "de", "c"),
    (None, "abc def fade", "en", "a"),
    (None, None, None, None),
]
DISTINCT_IDS = len(ROWS) - 2


def toxicity(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    return score_toxicity(docs, fit_toxicity(docs, labels_df, rounds=1))


def vectors(docs):
    embedding = F.array(F.length("text"), F.lit(1))
    return find_similar_vectors(
        docs.withColumns({"vec_id": docs.doc_id, "embedding": embedding})
    )


def chats(docs):
    turn_columns = {
        "conv_id": docs.doc_id,
        "turn": F.length("source"),
        "role": docs.lang,
    }
    return format_chats(
        docs.withColumns(
            {**turn_columns, "parts": F.array(make_part("text", text=docs.text))}
        )
    )


def contamination(docs):
    return find_contamination(
        docs, docs.filter("doc_id > 2").withColumn("item_id", docs.doc_id)
    )


def mixing(docs):
    return mix_sources(
        docs.withColumn("size", word_count("text")), rotating_weights(docs)
    )


# Each operator and its expected output row count for ROWS.
OPERATORS = {
    "language": (
        lambda docs: identify_language(docs, fit_language_filter(docs)),
        len(ROWS),
    ),
    "mixing": (mixing, len(ROWS)),
    "toxicity": (toxicity, len(ROWS)),
    "contamination": (contamination, len(ROWS)),
    "likelihood": (lambda docs: score_likelihood(docs, docs.doc_id > 1), len(ROWS)),
    "tokens": (
        lambda docs: count_tokens(docs, Vocabulary.read(VOCABULARY_FILE)),
        len(ROWS),
    ),
    "similar_documents": (find_near_duplicates, DISTINCT_IDS),
    "passages": (remove_repeats, DISTINCT_IDS),
    "vectors": (vectors, DISTINCT_IDS),
    "chats": (chats, 8),
}
STAGE_IDS = {
    "language_id": [1, 2, 3, 3, 4, 4, None],
    "near_duplicates": [1, 3, 4, 5, 6, None, None],
    "repeated_passages": [1, 3, 4, 5, 6, None, None],
    "decontamination": [row[0] for row in ROWS],
}


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run all operators and stages concurrently on edge-case and empty input, returning futures."""
    steps = {name: step for name, (step, _) in OPERATORS.items()}
    steps |= {
        name: lambda docs, stage=stage: stage(spark, docs, data_dir)
        for name, stage in STAGES
    }

    def run_step(name, rows):
        docs = create_literal_df(
            spark, rows, f"{DOCS_SCHEMA}, lang string, source string"
        ).coalesce(2)
        extra_columns = {name: F.lit("mine") for name in CONFLICTING_COLUMNS} | {
            "tags": F.expr("map('k', 1)")
        }
        return steps[name](docs.withColumns(extra_columns)).collect()

    with ThreadPoolExecutor(6) as pool:
        return {
            name: [pool.submit(run_step, name, rows) for rows in (ROWS, [])]
            for name in steps
        }


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_empty_result(results, name):
    assert results[name][1].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_documents_and_return_unique_column_names(results, name):
    rows = results[name][0].result()
    assert len(rows) == OPERATORS[name][1] and len(rows[0].asDict()) == len(rows[0])
    assert all(row["row"] == row["a.b`c"] == "mine" for row in rows if "tags" in row)


@pytest.mark.parametrize("name", STAGE_IDS)
def test_filtering_stages_return_expected_rows_and_preserve_columns(results, name):
    rows = results[name][0].result()
    assert sorted((row.doc_id for row in rows), key=str) == STAGE_IDS[name]
    assert all(
        row[4:] == (*["mine"] * len(CONFLICTING_COLUMNS), {"k": 1}) for row in rows
    )


def test_source_mix_upsamples_small_sources_and_drops_empty_texts(results):
    rows = results["source_mix"][0].result()
    assert sorted(row.copy for row in rows if row.source == "b") == [1, 1, 2, 2, 3, 3]
    assert all(row.text and row["row"] == "mine" for row in rows)
