"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
from os.path import commonprefix

import pytest

from forecourt.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tests.compare import assert_rows, get_query_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    extract_normalized_words,
    generate_text,
    with_ids,
)

ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    items = [(n, generate_text(rng, rng.randint(10, 40))) for n in range(12)]
    items += [
        (20, "One, two!"),
        (21, None),
        (22, "?"),
        (23, "again " * 30),
        (2, generate_text(rng, 15)),
    ]
    items += [(None, generate_text(rng, 15)), (100, items[3][1]), items[4]]
    texts = list(EDGE_CASE_TEXTS)
    for _, item in items * 3:
        words = (item or "").upper().split()
        passage = rng.choice([" ", ",\n"]).join(words[rng.choice([0, 0, 5]) :])
        texts.append(
            f"{generate_text(rng, rng.choice([0, 30, 600]))} {passage} {generate_text(rng, 3)}"
        )
    first_chunk = items[0][1].split()[:8]
    second_chunk = items[0][1].split()[8:16]
    return with_ids(rng, [*texts, " ".join(first_chunk), " ".join(second_chunk)]), items


def expected_contamination(text, items):
    words = extract_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = extract_normalized_words(item)
        size = min(13, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted(hit_positions),
        item_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "benchmark_bytes": 700}])
def test_contamination_matches_brute_force_regardless_of_shard_size(table, rows, sizes):
    docs, items = rows
    results = find_contamination(
        table(DOCS_SCHEMA, *docs), table(ITEMS_SCHEMA, *items), **sizes
    ).collect()
    assert len(results) == len(docs) and any(
        r.n_hit and not r.contaminated for r in results
    )
    for row in results:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        actual = row.n_words, row.n_hit, hit_positions, row.item_ids, row.contaminated
        assert actual == expected_contamination(row.text, items)


def test_finds_longest_match_for_each_item(table, rows):
    docs, items = rows[0][:30], rows[1]
    best_matches = {}
    for item_id, item in items:
        item = extract_normalized_words(item)
        for doc_id, words in (
            (doc_id, extract_normalized_words(text)) for doc_id, text in docs
        ):
            for i, j in (
                (i, j)
                for i, a in enumerate(item)
                for j, b in enumerate(words)
                if a == b
            ):
                match = -len(commonprefix([item[i:], words[j:]])), i, doc_id, j
                best_matches[item_id] = min(best_matches.get(item_id, match), match)
    expected = [
        (None if i is None else str(i), -n, *location)
        for i, (n, *location) in best_matches.items()
    ]
    assert_rows(
        longest_matches(
            table(DOCS_SCHEMA, *docs), table(ITEMS_SCHEMA, *items), 2000, 1000
        ),
        expected,
    )


def test_drops_documents_at_five_percent_overlap_without_shuffle(table):
    docs = table(DOCS_SCHEMA, (1, "key " + "x " * 19), (2, "key " + "x " * 20))
    clean_df = drop_contaminated(docs, table(ITEMS_SCHEMA, (1, "KEY")))
    assert [row.doc_id for row in clean_df.collect()] == [2]
    assert "Exchange" not in get_query_plan(clean_df)


def test_long_repetitive_item_is_fully_matched(table):
    text = "la " * 60_000
    (row,) = find_contamination(
        table(DOCS_SCHEMA, (1, text)), table(ITEMS_SCHEMA, (7, text))
    ).collect()
    assert (row.n_hit, row.item_ids) == (60_000, ["7"])
