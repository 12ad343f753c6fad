"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share the same slots, with one bit per
language in each slot, so a few probes return all languages that contain an n-gram. A text's hits
are counted per language and corrected for each filter's false positive rate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    segment_offsets,
    segment_ids,
    find_runs,
)
from forecourt.llm.frames import store, with_struct_fields
from forecourt.llm.tasks import Columns, as_bytes, map_text_blocks, text_udf
from forecourt.sources.tables import create_literal_df

UNDETERMINED = "und"
ORDERS = (2, 3, 4)

# Each probe derives its slot index from one of three 21-bit fields of the n-gram hash.
_PROBES, _PROBE_BITS = 3, 21
_SLOTS_PER_NGRAM = 10
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filter over ``languages``, which are ordered most frequent first.

    ``planes`` has one row of slots for every eight languages.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def build(
        cls, languages: Sequence[str], ngrams: Sequence[np.ndarray]
    ) -> LanguageFilter:
        """Build a filter from the hashed n-grams of each language."""
        target_slots = _SLOTS_PER_NGRAM * max(map(len, ngrams), default=0)
        n_slots = 2 ** min(_PROBE_BITS, target_slots.bit_length())
        planes = np.zeros((-(-len(languages) // 8), n_slots), np.uint8)
        fp_rates = []
        for lang_id, hashes in enumerate(ngrams):
            bitmap = np.zeros(n_slots, np.uint8)
            bitmap[np.concatenate(_slot_indices(hashes, n_slots))] = 1
            planes[lang_id // 8] |= bitmap << lang_id % 8
            fp_rates.append(bitmap.mean() ** _PROBES)
        return cls(tuple(languages), planes, np.array(fp_rates))

    def coverage(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram hit rate per language and its total n-gram count.

        Hit rates are corrected for false positives.
        """
        mask_counts = np.zeros((len(self.planes), len(texts) * 256), np.int64)
        for hashes, text_ids in _hash_ngrams(texts):
            slots, bin_offsets = (
                _slot_indices(hashes, self.planes.shape[1]),
                text_ids << 8,
            )
            for histogram, plane in zip(mask_counts, self.planes):
                lang_masks = np.bitwise_and.reduce([plane[probe] for probe in slots])
                histogram += np.bincount(
                    bin_offsets + lang_masks, minlength=len(histogram)
                )
        mask_counts = mask_counts.reshape(len(self.planes), len(texts), 256)
        hits = np.hstack(mask_counts @ _BYTE_TO_BITS)[:, : len(self.languages)]
        totals = mask_counts[0].sum(axis=1)
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        ), totals

    def predict(self, texts: Sequence[bytes]) -> Columns:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores, totals = self.coverage(texts)
        scores = scores.clip(0, 1)
        best_ids = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(best_ids), scores.max(
            axis=1
        )


def fit_language_filter(
    train_docs: DataFrame,
    documents_per_language: int = 5_000,
    min_share: float = 1e-5,
    min_relative_share: float = 0.2,
    max_languages: int = 256,
) -> LanguageFilter:
    """Fit a language filter on ``text`` and ``lang``, ignoring rows where either is null.

    Languages with more than ``documents_per_language`` rows are downsampled to about that many,
    using a hash of ``doc_id`` and ``text``. An n-gram is added to a language's filter if it makes
    up at least ``min_share`` of that language's n-grams, which bounds the filter size, and is at
    least ``min_relative_share`` times as frequent there as in any other language, which excludes
    quotations and mislabelled text. More than ``max_languages`` labels raise a ``ValueError``.
    """
    if min_share * 2**_PROBE_BITS < _PROBES:
        raise ValueError("min_share admits more n-grams than the filter has room for.")
    spark = train_docs.sparkSession
    train_docs = train_docs.select("doc_id", "lang", "text").filter(
        F.col("lang").isNotNull()
    )
    sizes = train_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sizes = sizes.limit(max_languages + 1).collect()
    if len(sizes) > max_languages:
        raise ValueError(f"There are more than max_languages={max_languages} labels.")
    rates = [
        (lang, i, documents_per_language / size) for i, (lang, size) in enumerate(sizes)
    ]
    rates = create_literal_df(spark, rates, "lang string, language int, rate double")
    in_sample = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**48)) < F.col("rate") * 2**48
    )
    sample = (
        train_docs.join(F.broadcast(rates), "lang")
        .filter(in_sample)
        .select("language", "text")
    )

    partials = map_text_blocks(
        sample, _count_ngrams, "language int, ngram long, n long", 2**21
    )
    counts = store(partials.groupBy("language", "ngram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    selected = (
        counts.join(F.broadcast(totals), "language")
        .withColumn("highest", F.max(share).over(Window.partitionBy("ngram")))
        .filter(
            share >= F.greatest(F.lit(min_share), F.col("highest") * min_relative_share)
        )
        .select("language", "ngram")
        .toArrow()
    )
    labels = selected["language"].to_numpy()
    hashes = selected["ngram"].to_numpy().view(np.uint64)
    ngrams = [hashes[labels == lang_id] for lang_id in range(len(sizes))]
    return LanguageFilter.build([lang for lang, _ in sizes], ngrams)


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Each row is classified from its text alone, without a shuffle. Texts that are null or have no
    letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the language that
    was more frequent in training.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        block_bytes=2**16,
    )
    return with_struct_fields(docs, predict_udf("text"))


def drop_unidentified(
    docs: DataFrame, model: LanguageFilter, min_score: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``min_score`` for a known language, unchanged."""
    predictions = identify_language(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_identified).select("row.*")


def _count_ngrams(block: pa.Table) -> Iterator[Columns]:
    lang_ids = block["language"].to_numpy()
    for lang_id in np.unique(lang_ids):
        texts = as_bytes(block["text"].filter(lang_ids == lang_id))
        hashes = np.sort(np.concatenate([hashes for hashes, _ in _hash_ngrams(texts)]))
        starts, counts = find_runs(hashes)
        yield np.full(len(starts), lang_id), hashes[starts].view(np.int64), counts


def _hash_ngrams(texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-gram hashes and their text indices for each n-gram order.

    Texts are normalized to lowercase letters separated by single spaces.
    """
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    letters = _lowercase_letter_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    starts = segment_offsets([len(text) for text in padded])[:-1]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[starts] = True
    letters = letters[keep_mask].astype(np.uint64)
    text_ids = segment_ids(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    rolling_hashes = letters + 1
    for order in range(2, max(ORDERS) + 1):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_GAMMA + letters[order - 1 :]
        if order in ORDERS:
            within_text = text_ids[: len(rolling_hashes)] == text_ids[order - 1 :]
            yield mix64(rolling_hashes[within_text]), text_ids[order - 1 :][within_text]


def _slot_indices(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    fields = (hashes >> probe * _PROBE_BITS for probe in range(_PROBES))
    return [(field & (n_slots - 1)).view(np.int64) for field in fields]


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )
