"""Test document, substring and vector deduplication against brute-force references."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.embeddings import (
    PivotIndex,
    find_similar_vectors,
    compute_link_recall,
)
from forecourt.llm.near_duplicates import find_near_duplicates
from forecourt.llm.substrings import remove_repeats
from tests.compare import assert_rows
from tests.conftest import LARGE_DATA_CONF, settings
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    find_connected_components,
    with_ids,
    split_words,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def shingles(text):
    words = split_words(text, lower=True)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


@pytest.mark.parametrize(
    "percent, cell, session", [(85, 2**18, {}), (80, 6000, LARGE_DATA_CONF)]
)
def test_near_duplicate_groups_match_brute_force(spark, table, percent, cell, session):
    rng = random.Random(percent)
    base = generate_text(rng, 130)
    passage = generate_text(rng, 60)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    numbered_words = [f"n{n}" for n in range(24)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[base] * 20,
        *(replace_random_words(rng, base, rng.randint(1, 4)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randint(3, 20))}" for _ in range(60)),
        # These have 20, 17 and 13 shingles, so the first two have exactly 85% Jaccard similarity.
        *(" ".join(numbered_words[:n_words]) for n_words in (24, 21, 17)),
    ]
    docs = with_ids(rng, texts)
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    expected = [
        (n, len(shingle_sets[n]), min_id, n == min_id)
        for n, min_id in find_connected_components(shingle_sets, edges).items()
    ]
    with settings(spark, session):
        result_df = find_near_duplicates(
            table(DOCS_SCHEMA, *docs), percent / 100, cell_shingles=cell
        )
        assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "size, options, session",
    [
        (20, {}, {}),
        (20, {"shard_words": 300, "block_bytes": 3000}, LARGE_DATA_CONF),
        (3, {"shard_words": 2000, "block_bytes": 9000}, {}),
        (7, {"shard_words": 2000, "block_bytes": 1000, "fan_out": 2}, {}),
    ],
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, table, size, options, session
):
    rng = random.Random(size)
    long_text = generate_text(rng, 3000)
    passage = generate_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            long_text,
            replace_random_words(rng, long_text, 60),
            f"{long_text[5000:]}\n\n{long_text[:7000]}",
            long_text.upper(),
        ),
        *(
            f"{generate_text(rng, n % 7)} {passage}\t{generate_text(rng, n % 5)}"
            for n in range(60)
        ),
        *(" ".join(passage.split()[:n_words]) for n_words in (19, 20)),
        *(generate_text(rng, 600, "a" * 12 + "b", 1) for _ in range(5)),
    ]
    docs = with_ids(rng, texts)
    seen = set()
    expected = {}
    for doc_id, text in sorted(docs):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - size + 1):
            if (window := tuple(words[start : start + size])) in seen:
                removed_positions.update(range(start, start + size))
            seen.add(window)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        expected[doc_id] = (
            len(words),
            len(removed_positions),
            sorted(removed_positions),
            remaining_words,
        )
    with settings(spark, session):
        rows = remove_repeats(table(DOCS_SCHEMA, *docs), size, **options).collect()
    assert len(rows) == len(docs)
    for row in rows:
        removed_positions = [
            position for span in row.removed_spans for position in range(*span)
        ]
        assert (
            row.n_words,
            row.n_removed,
            removed_positions,
            split_words(row.text),
        ) == expected[row.doc_id]
        assert removed_positions or row.text == dict(docs)[row.doc_id]


def test_remove_repeats_preserves_whitespace_in_remaining_text(table):
    texts = ["a b c", " x\ty\n\na b\nc  z \n", "w\na b c\n", "a b c"]
    result_df = remove_repeats(
        table(DOCS_SCHEMA, *enumerate(texts), (None, "a b c")), min_words=3
    )
    expected_texts = ["a b c", " x\ty\n\nz \n", "w", ""]
    assert_rows(
        result_df.select("doc_id", "text"),
        [*enumerate(expected_texts), (None, "a b c")],
    )


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the input unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def unit_vectors(rng, count):
    vectors = rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(table):
    rng = np.random.default_rng(1)
    pairs = zip(
        unit_vectors(rng, 1500), itertools.cycle([0.900001, 0.900001, 0.899999])
    )
    vectors = [
        v.tolist()
        for base, cosine in pairs
        for v in (base, make_vector_at_cosine(rng, base, cosine))
    ]
    vectors_df = table(VECTORS_SCHEMA, *enumerate(vectors))
    result_df = find_similar_vectors(vectors_df)
    link_counts = {
        row.vec_id: row.n_links for row in result_df.filter("n_links > 0").collect()
    }
    expected_ids = {n for n in range(3000) if n // 2 % 3 < 2}
    assert (
        set(link_counts) <= expected_ids
        and set(link_counts.values()) == {1}
        and len(link_counts) > 0.95 * len(expected_ids)
    )
    sample_hits = [n in link_counts for n in expected_ids if n % 20 == 0]
    assert compute_link_recall(
        vectors_df, result_df, block_vectors=100
    ) == pytest.approx(np.mean(sample_hits))


@pytest.mark.parametrize(
    "index",
    [
        PivotIndex(cell_vectors=25, cell_bytes=0),
        PivotIndex(cell_vectors=40, block_vectors=7),
    ],
)
def test_links_in_a_large_group_are_counted_once_across_tiles(
    table, as_if_large, index
):
    rng = np.random.default_rng(2)
    base_vectors = unit_vectors(rng, 150)
    cluster = [make_vector_at_cosine(rng, base_vectors[0], 0.995) for _ in range(70)]
    normalized = np.array(
        [
            *base_vectors,
            *cluster,
            *[cluster[0]] * 30,
            base_vectors[1],
            base_vectors[1],
            base_vectors[1],
        ]
    )
    scales = [1.0] * (len(normalized) - 2) + [1e200, 1e-200]
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    vectors = [
        *((v * s).tolist() for v, s in zip(normalized, scales)),
        *invalid_vectors,
    ]
    vectors += [base_vectors[2][:63].tolist(), [*base_vectors[2].tolist(), 0.0]]
    edges = [
        (a, b)
        for a, b in np.argwhere(normalized @ normalized.T >= 0.9).tolist()
        if a != b
    ]
    degrees = Counter(a for a, _ in edges)
    components = find_connected_components(range(len(vectors)), edges)
    vectors_df = table(
        VECTORS_SCHEMA, *enumerate(vectors), (None, vectors[0]), (3, vectors[3])
    )
    result_df = find_similar_vectors(vectors_df, index=index)
    expected = [
        (n, degrees[n], min_id, n == min_id) for n, min_id in components.items()
    ]
    assert_rows(result_df, [*expected, (None, 0, None, True)])


def test_vector_chain_forms_one_component_across_blocks(table):
    angles = np.random.default_rng(3).permutation(60) * 0.05
    vectors_df = table(
        VECTORS_SCHEMA, *((n, [math.cos(a), math.sin(a)]) for n, a in enumerate(angles))
    )
    index = PivotIndex(max_pivots=1, block_vectors=9, waves=1)
    degrees = (np.abs(angles[:, None] - angles) < 0.07).sum(axis=1) - 1
    expected = [(n, int(degree), 0, n == 0) for n, degree in enumerate(degrees)]
    assert_rows(find_similar_vectors(vectors_df, math.cos(0.07), index), expected)


def test_cell_size_grows_with_average_posting_list_up_to_byte_limit():
    index = PivotIndex()
    assert index.cell_size(10_000, 800, 64) == index.cell_vectors
    assert index.cell_size(50_000_000, 16_384, 64) > index.posted * 50_000_000 / 16_384
    assert index.cell_size(10**10, 16_384, 1024) * 1024 * 8 <= index.cell_bytes
