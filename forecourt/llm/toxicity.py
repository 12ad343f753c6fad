"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labelled data, so it covers the same languages. Features for
labelled texts use out-of-fold lexicon weights to prevent target leakage; otherwise the trees would
overfit to terms that are in the lexicon only because of the text being featurized.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    HashTable,
    deduplicate_segments,
    mix64,
    factorize,
    segment_ids,
    find_runs,
)
from forecourt.llm.frames import store, temp_column_name
from forecourt.llm.tasks import (
    Columns,
    as_bytes,
    to_list_array,
    map_text_blocks,
    text_udf,
)
from forecourt.llm.words import (
    WHITE_SPACE,
    Words,
    hash_ranges,
    make_translation_table,
    split_words,
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur",
    "du dich dir dein deine euch euer",
    "tu toi te ton ta tes vous votre vos",
    "tú ti tus usted ustedes vosotros",
)
# A term within this many words of a second-person pronoun is treated as targeting the reader.
PROXIMITY_WINDOW_WORDS = 4
# Prefix lengths in bytes used as stems, so that inflected forms of a word share statistics.
STEM_BYTES = (5, 7)
# Weight thresholds for counting lexicon hits. A weight is a lower bound on a term's toxicity rate.
TIERS = (0.4, 0.6, 0.8)
NUM_FOLDS = 5

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_MASKING_CHARS = f"{string.digits}@$*#".encode()
_SEPARATORS = WHITE_SPACE + string.punctuation.encode().translate(None, _MASKING_CHARS)
_TRANSLATION_TABLE = make_translation_table(_SEPARATORS, lower=True)
_CHARACTER_KINDS = {
    "capitals": string.ascii_uppercase.encode(),
    "exclamations": b"!?",
    "punctuation": string.punctuation.encode(),
}
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(NUM_FOLDS)
]


@dataclass(frozen=True)
class Lexicon:
    """Maps each term hash to a row of out-of-fold weights, followed by its all-folds weight."""

    rows: HashTable
    weights: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If training lacked either class, it has no trees and predicts ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 30_000,
    max_terms: int = 100_000,
    rounds: int = 25,
    depth: int = 3,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    At most ``max_labelled`` labels are sampled by a seeded hash, and the lexicon keeps its top
    ``max_terms`` terms. Label rows containing nulls are dropped. Duplicate ids are resolved by
    taking the maximum label and text. One fold is held out for calibration, provided both classes
    occur in both the training and holdout sets.
    """
    sampled_labels = store(
        labels.select(
            "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"))
        .limit(max_labelled)
    )
    sample_df = store(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )
    split_label_counts = (
        sample_df.groupBy(F.col("fold") == 0, "label").count().collect()
    )
    num_toxic = sum(n for _, label, n in split_label_counts if label)
    total = sum(n for *_, n in split_label_counts)
    if num_toxic in (0, total):
        return ToxicityModel(num_toxic / max(total, 1))

    lexicon = _fit_lexicon(sample_df, num_toxic / total, max_terms)
    features_df = _with_features(sample_df, lexicon, F.col("fold")).drop("text")
    # Boosting makes many short passes; a few sorted partitions keep them fast and deterministic.
    num_partitions = -(-total // 10_000)
    sorted_df = store(
        features_df.repartitionById(
            num_partitions, F.hash("doc_id")
        ).sortWithinPartitions("doc_id")
    )
    train_df, calibration_df = sorted_df, sorted_df
    if len(split_label_counts) == 4:
        train_df = sorted_df.filter(F.col("fold") != 0)
        calibration_df = sorted_df.filter(F.col("fold") == 0)
    gbt = GBTClassifier(
        maxIter=rounds, maxDepth=depth, stepSize=0.2, maxBins=128, seed=seed
    )
    # Each leaf needs at least 10% as many rows as the minority class, to avoid fitting label noise.
    minority_fraction = min(num_toxic, total - num_toxic) / total
    trees = gbt.setMinWeightFractionPerNode(minority_fraction / 10).fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return ToxicityModel(
        num_toxic / total, lexicon, trees, isotonic.fit(trees.transform(calibration_df))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the calibrated probability (0 to 1) that the text is toxic.

    Each row is scored from its text alone, without a shuffle. Null and empty texts are scored as
    texts with no matches.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(model.base_rate))
    packed_df = docs.select("text", F.struct("*").alias("row"))
    features_df = _with_features(packed_df, model.lexicon, F.lit(NUM_FOLDS))
    scored_df = model.calibration.transform(model.trees.transform(features_df))
    temp_col = temp_column_name()
    scored_df = scored_df.select("row.*", F.col("score").alias(temp_col))
    return scored_df.withColumn("score", F.col(temp_col)).drop(temp_col)


def extract_text_features(
    texts: Sequence[bytes], lexicon: Lexicon, folds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return named features for a block of texts. ``folds`` selects each text's weight column."""
    words = _tokenize(texts)
    text_ids = segment_ids(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids[indices], weights, len(texts))

    def max_per_text(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_ids[indices], weights)
        return result

    max_by_kind = {}
    word_weights = np.zeros(len(text_ids))
    terms = list(_hash_terms(words))
    for kind, (positions, hashes) in zip(("word", *STEM_BYTES), terms):
        rows = lexicon.rows.get(hashes)
        positions = positions[rows != HashTable.MISSING]
        rows = rows[rows != HashTable.MISSING]
        weights = lexicon.weights[rows, folds[text_ids[positions]]]
        word_weights[positions] = np.maximum(word_weights[positions], weights)
        max_by_kind[f"strongest_{kind}"] = max_per_text(positions, weights)
    hits = np.flatnonzero(word_weights)
    # Trees break ties between splits by feature order, so put the most general feature first.
    features = {
        "strongest": max_per_text(hits, word_weights[hits]),
        **max_by_kind,
        "words": words.counts,
    }
    features["lexicon_density"] = sum_per_text(hits, word_weights[hits]) / word_counts
    for tier in TIERS:
        features[f"hits_{tier}"] = sum_per_text(hits[word_weights[hits] >= tier])
        features[f"density_{tier}"] = features[f"hits_{tier}"] / word_counts

    pronouns = np.flatnonzero(_PRONOUNS.get(terms[0][1]) != HashTable.MISSING)
    window_starts = np.maximum(
        hits - PROXIMITY_WINDOW_WORDS, words.offsets[text_ids[hits]]
    )
    window_ends = np.minimum(
        hits + PROXIMITY_WINDOW_WORDS + 1, words.offsets[text_ids[hits] + 1]
    )
    targeted_hits = hits[
        np.searchsorted(pronouns, window_starts)
        < np.searchsorted(pronouns, window_ends)
    ]
    features["second_person"] = sum_per_text(pronouns) / word_counts
    features["aimed_at_reader"] = sum_per_text(
        targeted_hits, word_weights[targeted_hits]
    )
    features["obfuscated"] = sum_per_text(_find_obfuscated_words(words)) / word_counts

    byte_lengths = np.array([len(text) for text in texts])
    for kind, characters in _CHARACTER_KINDS.items():
        stripped_lengths = np.array(
            [len(text.translate(None, characters)) for text in texts]
        )
        features[kind] = (byte_lengths - stripped_lengths) / np.maximum(byte_lengths, 1)
    return features


def _with_features(docs: DataFrame, lexicon: Lexicon, fold: Column) -> DataFrame:
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def featurize(texts: list[bytes], folds: pa.Array) -> Columns:
        features = extract_text_features(
            texts, broadcast_lexicon.value, folds.to_numpy()
        )
        matrix = np.column_stack(list(features.values()))
        return [to_list_array(matrix.ravel(), np.full(len(texts), len(features)))]

    features_struct = text_udf(docs.sparkSession, featurize, "features array<double>")(
        "text", fold
    )
    return docs.withColumn("features", array_to_vector(features_struct["features"]))


def _fit_lexicon(sample_df: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    term_counts = map_text_blocks(
        sample_df, _count_terms, "term long, cell int, n int", 2**22
    )
    count_exprs = (
        F.sum(F.when(F.col("cell") == i, F.col("n")).otherwise(0))
        for i in range(2 * NUM_FOLDS)
    )
    clean, toxic = (
        sum(map(F.col, names))
        for names in (_LABEL_FOLD_COLUMNS[:NUM_FOLDS], _LABEL_FOLD_COLUMNS[NUM_FOLDS:])
    )
    min_toxic_rate = base_rate + (1 - base_rate) / 5
    terms = (
        term_counts.groupBy("term")
        .agg(
            *(
                count.alias(name)
                for count, name in zip(count_exprs, _LABEL_FOLD_COLUMNS)
            )
        )
        .filter((toxic >= 2) & (toxic > (toxic + clean) * min_toxic_rate))
        .orderBy(F.desc(toxic / (toxic + clean + 4)), "term")
        .limit(max_terms)
        .toArrow()
    )
    counts = np.column_stack(
        [terms[name].to_numpy() for name in _LABEL_FOLD_COLUMNS]
    ).reshape(-1, 2, NUM_FOLDS)
    out_of_fold_counts = counts.sum(axis=2, keepdims=True) - np.pad(
        counts, [(0, 0), (0, 0), (0, 1)]
    )
    weights = _wilson_lower_bound(
        out_of_fold_counts[:, 1], out_of_fold_counts.sum(axis=1)
    )
    weights[weights <= min_toxic_rate] = 0
    keys = terms["term"].to_numpy().view(np.uint64)
    return Lexicon(HashTable(keys, np.arange(len(keys), dtype=np.int32)), weights)


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 1.96
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z**2 / 4
    )
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _count_terms(block: pa.Table) -> Iterator[Columns]:
    """Yield the document frequency of each term by label and fold."""
    group_ids = block["label"].to_numpy() * NUM_FOLDS + block["fold"].to_numpy()
    for group_id in np.unique(group_ids):
        words = _tokenize(as_bytes(block["text"].filter(group_ids == group_id)))
        for positions, hashes in _hash_terms(words):
            deduped_hashes, _ = deduplicate_segments(
                hashes, np.diff(np.searchsorted(positions, words.offsets))
            )
            deduped_hashes.sort()
            starts, counts = find_runs(deduped_hashes)
            yield deduped_hashes[starts].view(np.int64), np.full(
                len(starts), group_id
            ), counts


def _tokenize(texts: Sequence[bytes]) -> Words:
    return split_words(
        [t.decode(errors="replace").lower().encode() for t in texts], _TRANSLATION_TABLE
    )


def _hash_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, hashes)`` for whole words, then for each stem length."""
    normalized = words.data.translate(_LEETSPEAK_TABLE)
    yield np.arange(len(words.starts)), hash_ranges(
        normalized, words.starts, words.ends
    )
    for length in STEM_BYTES:
        positions = np.flatnonzero(words.ends - words.starts >= length)
        yield positions, mix64(
            hash_ranges(
                normalized, words.starts[positions], words.starts[positions] + length
            )
        )


def _find_obfuscated_words(words: Words) -> np.ndarray:
    """Return the positions of words with a digit or masking symbol adjacent to a letter."""
    data = np.frombuffer(words.data, np.uint8)
    symbol_offsets = np.flatnonzero(
        np.frombuffer(words.data.translate(_IS_MASKING), bool)
    )
    neighbours = data[np.stack([symbol_offsets - 1, symbol_offsets + 1])]
    symbol_offsets = symbol_offsets[
        ((neighbours >= ord("a")) & (neighbours <= ord("z"))).any(axis=0)
    ]
    return factorize(np.searchsorted(words.starts, symbol_offsets, "right") - 1)[0]


def _build_word_set(lines: Sequence[str]) -> HashTable:
    hashes = np.unique(_tokenize([line.encode() for line in lines]).hashes())
    return HashTable(hashes, np.ones(len(hashes), np.int8))


_IS_MASKING = bytes(byte in _MASKING_CHARS for byte in range(256))
_PRONOUNS = _build_word_set(SECOND_PERSON_PRONOUNS)
