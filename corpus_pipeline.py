"""Build a training mix from raw documents in five stages, with intermediate results in Parquet.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. All stages but the last preserve the input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.language import drop_unidentified, fit_language_filter
from forecourt.llm.mixing import mix_sources, repeat_rows
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.queries import rotating_weights
from forecourt.llm.substrings import remove_repeats
from forecourt.llm.words import word_count
from forecourt.runtime import new_scratch_path
from forecourt.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``.

    Unlabeled documents can pass the filter, but a table with no labels yields an empty result.
    """
    return drop_unidentified(docs, fit_language_filter(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 20-word spans and drop documents that become empty as a result.

    ``n_chars`` is recomputed for modified documents.
    """
    deduped = remove_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")))
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    filtered = deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return filtered.select(row.alias("row")).select("row.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mix the same size as ``docs``, with source weights cycling through 1, 2, 3.

    The result has one row per sampled ``copy`` of a document, with the document's ``size`` in
    words and number of ``copies``, and its source's ``source_size`` and ``target``.
    """
    docs_with_size = docs.withColumn("size", word_count("text"))
    return repeat_rows(mix_sources(docs_with_size, rotating_weights(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, leaving outputs in the session's shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
