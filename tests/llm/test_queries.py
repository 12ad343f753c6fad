"""Test the built-in queries and the corpus pipeline on the sample tables."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from forecourt.llm import queries
from tests.compare import assert_rows, run_sql
from tests.llm.corpus import split_words

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_documents: queries.NEAR_DUPLICATE_DOCUMENTS_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
}
FOLDS = {
    queries.document_languages: (4, 2),
    queries.toxicity_scores: (3, 1),
    queries.document_likelihoods: (5, 1),
}


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> dict:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def runs(spark, folder) -> dict:
    """Map each query to a future holding its DataFrame and collected rows."""

    def run_query(query):
        result_df = query(spark, folder)
        return result_df, result_df.collect()

    other_queries = corpus_pipeline.run, queries.source_mix, queries.token_counts
    all_queries = *other_queries, *FOLDS, *SQL_BY_QUERY, queries.near_duplicate_vectors
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in all_queries}


@pytest.fixture(scope="module")
def rows_of(runs):
    return lambda query: runs[query].result()[1]


def test_results_are_unchanged_after_executor_loss(spark, runs):
    # Simulate losing the only local executor by dropping its shuffle outputs and cached blocks.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    for future in runs.values():
        result_df, rows = future.result()
        assert_rows(result_df.collect(), rows)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(rows_of, folder, query):
    columns, expected = run_sql(SQL_BY_QUERY[query], folder)
    assert list(rows_of(query)[0].asDict()) == [name for name, _ in columns]
    assert_rows(rows_of(query), expected)


@pytest.mark.parametrize("query", FOLDS)
def test_holdout_split_uses_crc32_of_doc_id(rows_of, documents, query):
    n_folds, holdout_fold = FOLDS[query]
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % n_folds == holdout_fold)
        for doc_id in documents
    ]
    assert_rows((row[:2] for row in rows_of(query)), expected)


def test_language_identification_is_accurate_on_holdout(rows_of, documents):
    holdout_rows = [row for row in rows_of(queries.document_languages) if row.held_out]
    assert sum(
        r.lang_pred == documents[r.doc_id]["lang"] for r in holdout_rows
    ) > 0.98 * len(holdout_rows)


def test_toxicity_recall_and_specificity_on_holdout(rows_of, folder):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pydict()
    labels = dict(zip(labels["doc_id"], labels["toxic"]))
    holdout_rows = (row for row in rows_of(queries.toxicity_scores) if row.held_out)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in holdout_rows
    )
    assert (
        confusion_matrix[1, 1] > 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )


def test_ngram_likelihood_exceeds_unigram_baseline_on_holdout(rows_of):
    holdout_rows = [
        row for row in rows_of(queries.document_likelihoods) if row.held_out
    ]
    assert sum(row.base_score < row.score < 0 for row in holdout_rows) > 0.8 * len(
        holdout_rows
    )


def test_sizes_are_computed_for_every_row(rows_of, documents, folder):
    assert_rows(
        (row[:2] for row in rows_of(queries.source_mix)),
        ((doc_id, len(split_words(row["text"]))) for doc_id, row in documents.items()),
    )
    assert_rows(
        (row[:2] for row in rows_of(queries.token_counts)),
        ((doc_id, len(row["text"].encode())) for doc_id, row in documents.items()),
    )
    n_vectors = pq.read_metadata(f"{folder}/embeddings.parquet").num_rows
    assert (
        len({row.vec_id for row in rows_of(queries.near_duplicate_vectors)})
        == n_vectors
    )


def test_pipeline_applies_every_stage(rows_of, documents):
    output_rows = rows_of(corpus_pipeline.run)
    texts = {row.doc_id: row.text for row in output_rows}
    assert len(texts) > len(documents) / 2 and all(
        len(row.text) == row.n_chars for row in output_rows
    )
    assert all(
        r.kept for r in rows_of(queries.near_duplicate_documents) if r.doc_id in texts
    )
    contaminated_ids = [
        r.doc_id for r in rows_of(queries.benchmark_overlap) if r.contaminated
    ]
    assert contaminated_ids and all(
        texts.get(doc_id) != documents[doc_id]["text"] for doc_id in contaminated_ids
    )
    changed_ids = {
        doc_id for doc_id, text in texts.items() if text != documents[doc_id]["text"]
    }
    ids_with_repeats = {
        row.doc_id for row in rows_of(queries.repeated_passages) if row.n_removed
    }
    assert changed_ids and changed_ids <= ids_with_repeats
    source_word_counts = Counter()
    for row in output_rows:
        source_word_counts[row.source] += len(split_words(row.text))
    assert source_word_counts == pytest.approx(
        {row.source: row.target for row in output_rows}, rel=0.01
    )
