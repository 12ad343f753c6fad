"""Test chat formatting and parsing. All turns and attachments are synthetic."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from forecourt.llm.chat import (
    PART_SCHEMA,
    format_chats,
    parse_turns,
    extract_span_texts,
)
from tests.compare import get_query_plan

TURNS_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
TEXT_FRAGMENTS = (
    *(
        "<s>",
        "</s>",
        "<|content|>",
        "<|image|>",
        "[INST]",
        "[/INST]",
        "<\\/s>",
        "[\\\\INST]",
    ),
    *(
        "<",
        "[",
        "\\",
        "/",
        "s>",
        "|",
        "INST]",
        "$1",
        "\n",
        " ",
        "\ufeff",
        "\ufffe",
        "🙂",
        "ok",
    ),
)


def make_text_part(text):
    return {"type": "text", "text": text}


def test_roles_and_text_round_trip_and_loss_spans_cover_only_assistant_turns(table):
    rng = random.Random(1)

    def make_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))

    chats = {
        n: [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(1 + n % 6)
        ]
        for n in range(300)
    }
    chats[300] = [
        ("assistant", "\\" * 50_000 + "<" * 50_000 + make_text()) for _ in range(3)
    ]
    rows = [
        (n, i, role, [make_text_part(t)])
        for n, c in chats.items()
        for i, (role, t) in enumerate(c)
    ]
    rng.shuffle(rows)
    formatted_df = format_chats(table(TURNS_SCHEMA, *rows))
    text_col = F.col("formatted")
    spans_col = F.col("loss_spans")
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(text_col),
            "loss": extract_span_texts(text_col, spans_col),
        }
    )
    results = parsed_df.collect()
    assert {row.conv_id: list(map(tuple, row.turns)) for row in results} == chats
    for row in results:
        assert row.loss == [
            text for role, text in chats[row.conv_id] if role == "assistant"
        ]
        assert (
            row.formatted.count("</s>") == len(row.turns)
            and "[INST]" not in row.formatted
        )
        for start, end in row.loss_spans:
            assert row.formatted[:start].endswith("<s>assistant<|content|>")
            assert row.formatted.index("</s>", start) == end
    plan = get_query_plan(formatted_df)
    assert "Python" not in plan and plan.count("hashpartitioning") == 1


def test_attachments_become_ordered_placeholders_with_references_and_token_counts(
    table,
):
    image = {"type": "image", "uri": "a.png", "width": 57, "height": 28}
    audio = {"type": "audio", "uri": "b.wav", "seconds": 1.5}
    document = {"type": "document", "uri": "c.pdf", "pages": 2}
    invalid_size_parts = [
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": math.nan},
    ]
    turns = [
        (1, 1, "assistant", [make_text_part("<"), make_text_part("/s>"), document]),
        (1, 0, "user", [image, make_text_part("<|image|>?"), audio]),
        (2, 0, "user", invalid_size_parts),
    ]
    first, second = sorted(format_chats(table(TURNS_SCHEMA, *turns)).collect())
    assert first.formatted == (
        "<s>user<|content|><|image|>\n<\\|image|>?\n<|audio|></s>"
        "<s>assistant<|content|><\n/s>\n<|document|></s>"
    )
    assert [
        (a.uri, a.tokens, first.formatted[a.start : a.end]) for a in first.attachments
    ] == [
        ("a.png", 3, "<|image|>"),
        ("b.wav", 38, "<|audio|>"),
        ("c.pdf", 2048, "<|document|>"),
    ]
    assert [first.formatted[start:end] for start, end in first.loss_spans] == [
        "<",
        "/s>",
    ]
    assert (first.attachment_tokens, second.attachment_tokens) == (2089, 256 + 750)


def test_keeps_null_tied_and_duplicate_turns_in_deterministic_order(table):
    turns = [
        (None, None, "a", [make_text_part("last")]),
        (None, 1, "b", [make_text_part("y")]),
        *[(None, 1, "b", [make_text_part("x")])] * 2,
        (None, 1, None, None),
        (None, 0, "assistant", [make_text_part(None)]),
        (None, 2, "c", [None, {"type": "other", "text": "z"}]),
    ]
    formatted_df = format_chats(table(TURNS_SCHEMA, *turns), turns_per_row=None)
    (row,) = formatted_df.select(parse_turns(F.col("formatted"))).collect()
    expected = ["assistant:", ":", "b:x", "b:x", "b:y", "c:\nz", "a:last"]
    assert [f"{role}:{text}" for role, text in row[0]] == expected


def test_long_conversation_is_split_losslessly_across_rows(table):
    turns = table(
        TURNS_SCHEMA, *((1, n, "user", [make_text_part(str(n))]) for n in range(3000))
    )
    segments = [row.formatted for row in sorted(format_chats(turns).collect())]
    full_text = format_chats(turns, turns_per_row=None).first().formatted
    assert len(segments) == 3 and "".join(segments) == full_text
