"""The in-task algorithms against their plainest definitions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import arrays, exchange, sketches, words
from forecourt.llm.components import EDGES_SCHEMA, connected_components
from forecourt.llm.suffix_array import SuffixArray
from forecourt.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows
from tests.llm.corpus import find_connected_components

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
small_alphabet_texts = st.text("abc", max_size=40)
integer_set_lists = st.lists(st.frozensets(st.integers(0, 12)), max_size=30)


@deterministic_settings
@given(st.lists(st.text("aB \n\0é", max_size=40).map(str.encode)))
def test_words_are_found_and_only_equal_ones_share_a_hash(texts):
    found = words.split_words(texts, words.LOWER_CASE)
    expected = [word for text in texts for word in text.lower().split()]
    assert found.take(slice(None)) == expected
    assert found.counts.tolist() == [len(text.split()) for text in texts]
    hashes = found.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@deterministic_settings
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_a_hash_table_is_a_dictionary(keys, others):
    known = {key: value for value, key in enumerate(keys)}
    table = arrays.HashTable(np.array(list(known), np.uint64), np.arange(len(known)))
    asked = [*known, *others]
    assert table.get(np.array(asked, np.uint64)).tolist() == [
        known.get(key, -1) for key in asked
    ]


@deterministic_settings
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1)), max_size=3))
def test_packing_loses_nothing(columns):
    packed = exchange.pack(*(np.array(column, np.int64) for column in columns))
    assert [
        column.view(np.int64).tolist() for column in exchange.unpack(packed)
    ] == columns


@deterministic_settings
@given(integer_set_lists, integer_set_lists)
def test_overlaps_are_sizes_of_intersections(left, right):
    def flat(side):
        return np.array([x for s in side for x in s], int), np.array(
            [len(s) for s in side], int
        )

    right = right * 5
    counts = arrays.intersection_sizes(*flat(left), *flat(right))
    assert counts.tolist() == [[len(a & b) for b in right] for a in left]


@deterministic_settings
@given(small_alphabet_texts, small_alphabet_texts)
def test_a_suffix_array_finds_longest_matches_and_all_their_places(text, query):
    def symbols(letters):
        return arrays.mix64(np.array([ord(letter) for letter in letters]))

    index, patterns = SuffixArray(symbols(text + "$")), arrays.RollingHash(
        symbols(query + "#")
    )
    starts = np.arange(len(query))
    longest = index.longest_matches(patterns, starts, len(query) - starts)
    firsts, counts = index.occurrences(patterns, starts, longest)
    for start, length, first, count in zip(starts, longest, firsts, counts):
        suffix = query[start:]
        assert length == max(n for n in range(len(suffix) + 1) if suffix[:n] in text)
        places = [
            p for p in range(len(text) + 1) if text.startswith(suffix[:length], p)
        ]
        assert sorted(index.order[first : first + count]) == places


@deterministic_settings
@given(small_alphabet_texts, small_alphabet_texts, st.integers(1, 5))
def test_a_suffix_automaton_gives_the_first_end_of_every_window(text, query, length):
    automaton = SuffixAutomaton()
    automaton.extend(text)
    windows = (query[max(end - length, 0) : end] for end in range(1, len(query) + 1))
    ends = [
        text.find(w) + length - 1 if len(w) == length and w in text else -1
        for w in windows
    ]
    assert automaton.first_ends(query, length) == ends


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_overlap_no_worse_than_minhash(size):
    pairs, bins, shift = 300, 128, size // 3
    starts = np.repeat(np.arange(pairs) * 2 * size, 2) + np.tile([0, shift], pairs)
    sizes = np.full(2 * pairs, size)
    elements = arrays.mix64(arrays.ranges(starts, sizes))
    rows = sketches.fast_sketch(elements, sizes, bins)
    agreement = (rows[::2] == rows[1::2]).mean(axis=1)
    assert (rows != arrays.UINT64_MAX).all()
    assert agreement.mean() == pytest.approx(0.5, abs=0.01)
    assert agreement.var() < 1.25 * 0.25 / bins
    assert (sketches.fast_sketch(elements[:size], sizes[:1], bins) == rows[0]).all()


def test_components_join_a_long_chain_and_a_hub_across_many_tasks(table):
    rng = random.Random(1)
    nodes = rng.sample(range(10**6), 900)
    links = [*zip(nodes[:299], nodes[1:300]), *((10**6, node) for node in nodes[300:])]
    rng.shuffle(links)
    found = connected_components(
        table(EDGES_SCHEMA, *links).repartition(6), links_per_task=150
    )
    expected = find_connected_components([*nodes, 10**6], links)
    assert_rows(found, [pair for pair in expected.items() if pair[0] != pair[1]])
