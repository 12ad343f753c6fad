"""Predefined queries that take ``(spark, data_dir)`` and run on a directory of Parquet tables.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels`` (``doc_id``,
``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings`` (``vec_id``, ``embedding``).
Queries that can be expressed in SQL are followed by the equivalent DuckDB statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_contamination
from forecourt.llm.embeddings import find_similar_vectors
from forecourt.llm.frames import store
from forecourt.llm.language import fit_language_filter, identify_language
from forecourt.llm.likelihood import score_likelihood
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.substrings import remove_repeats
from forecourt.llm.token_counts import Vocabulary, count_tokens
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.words import WORD_PATTERN, word_count
from forecourt.operators.ordering import renumber_rows
from forecourt.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold by a checksum of their id. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(4, 2)
    )
    model = fit_language_filter(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2 and 3 round-robin to the sources, sorted by name with nulls last."""
    sources = docs.select("source").distinct()
    numbered = renumber_rows(sources, [F.asc_nulls_last("source")], "number")
    return numbered.select("source", (F.col("number") % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = store(docs.select("doc_id", "source", word_count("text").alias("size")))
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mix_sources(doc_sizes, rotating_weights(doc_sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out(3, 1))
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(3, 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination and a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


# Use translate() because DuckDB's lower() would also lowercase non-ASCII letters.
_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, n, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM (SELECT *, least(13, len(words)) AS n FROM items) WHERE n > 0),
runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS first, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM windows)) AS n FROM docs)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(first, first + n)) AS word
          FROM runs JOIN windows USING (n, run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(hits.items), 0) AS n_items,
    sha256(coalesce(array_to_string(hits.items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model of the training split."""
    scores = score_likelihood(read_table(spark, data_dir, "documents"), ~held_out(5, 1))
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, Vocabulary.read(VOCABULARY_FILE)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '{WORD_PATTERN}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reach GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence of each.

    Returns the number of words removed from each document and a digest of the remaining text.
    """
    deduped = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    digest = F.sha2(F.coalesce(remaining_text, F.lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGES_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS first,
        unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS run
    FROM docs),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches and cluster, using a cosine similarity threshold of 0.9."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))
