r"""Format multimodal conversations (text, images, audio, documents) for training, in Spark SQL.

Each turn is rendered as ``<s>role<|content|>parts</s>``, with newline-separated parts and a
placeholder such as ``<|image|>`` for each attachment. Control tokens inside a role or text are
escaped by inserting a backslash after the first character, as in ``<\/s>``, even if backslashes
are already there. This prevents control token injection, leaves ordinary text unchanged, and lets
``unescape`` restore the original text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)
TURN_START = "<s>"
CONTENT = "<|content|>"
TURN_END = "</s>"

# Matches the first character of <s>, </s>, <|, [INST] or [/INST], even if already escaped.
_CONTROL_TOKEN_START = r"(<(?=\\*+(?:/?s>|\|))|\[(?=\\*+/?INST\]))"
_PART_SEPARATOR = "\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL_TOKEN_START, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL_TOKEN_START + r"\\", "$1")


def make_part(part_type: str, **fields: Column) -> Column:
    """Build a ``PART_SCHEMA`` struct of the given type. Omitted fields are null."""
    names = ("text", "uri", "width", "height", "seconds", "pages")
    if unknown := set(fields) - set(names):
        raise ValueError(f"A part has no field {', '.join(sorted(unknown))}.")
    return F.struct(
        F.lit(part_type), *(fields.get(name, F.lit(None)) for name in names)
    ).cast(PART_SCHEMA)


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part according to its type. Subclasses may override any ``visit_`` method.

    An attachment's ``tokens`` is the number of tokens its placeholder expands to in the model.
    Missing, non-positive or non-finite sizes fall back to the defaults defined here. Null parts
    and parts with a null or unknown type are treated as text.
    """

    patch_pixels: int = 28
    default_pixels: int = 448
    tokens_per_second: int = 25
    default_seconds: float = 30.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        part_type = part["type"]
        return (
            F.when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _make_segment("text", escape(part["text"]), F.lit(None), F.lit(None))

    def visit_image(self, part: Column) -> Column:
        sizes = (
            _positive_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        patch_cols, patch_rows = (F.ceil(size / self.patch_pixels) for size in sizes)
        return self.placeholder("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        seconds = _positive_or_default(part["seconds"], self.default_seconds)
        return self.placeholder("audio", part, F.ceil(seconds * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        pages = _positive_or_default(part["pages"], 1).cast("bigint")
        return self.placeholder("document", part, pages * self.tokens_per_page)

    def placeholder(self, part_type: str, part: Column, tokens: Column) -> Column:
        return _make_segment(part_type, F.lit(f"<|{part_type}|>"), part["uri"], tokens)


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_row: int | None = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    Turns are bucketed by turn number into segments of ``turns_per_row``, with one output row per
    conversation and ``segment``, so long conversations are spread across tasks. With ``None``,
    each conversation is a single row and must fit in one task. The output has ``conv_id``,
    ``segment`` and:

    - ``formatted``: the rendered text;
    - ``loss_spans``: the spans of the text parts of ``trained_role``, as zero-based code point
      offsets into ``formatted``;
    - ``attachments``: in order, each with ``type``, ``uri``, ``tokens``, ``start`` and ``end``;
    - ``attachment_tokens``: the total token count of the attachments.

    Duplicate rows are kept as separate turns. Turns with a null number sort last, or go to a null
    segment, and ties are broken by role and parts. A null role, text or parts array is treated as
    empty. Rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """
    segment = (
        F.floor(F.col("turn") / turns_per_row)
        if turns_per_row
        else F.lit(0).cast("bigint")
    )
    partition_keys = ["conv_id", "segment"] if turns_per_row else ["conv_id"]
    segmented_turns = turns.select(
        "conv_id", segment.alias("segment"), "turn", "role", "parts"
    )
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(CONTENT))
    rendered_parts = F.transform(
        F.coalesce("parts", F.array()), lambda part: visitor.visit(part)
    )
    body = F.array_join(F.col("pieces.text"), _PART_SEPARATOR)
    preceding_window = (
        Window.partitionBy(partition_keys)
        .orderBy(F.asc_nulls_last("turn"), "role", "parts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Do the only shuffle up front, before the text is copied into derived columns.
    turns_with_offsets = (
        segmented_turns.repartition(*partition_keys)
        .withColumns({"header": header, "pieces": rendered_parts})
        .withColumn("formatted", F.concat("header", body, F.lit(TURN_END)))
        .withColumn(
            "offset",
            F.zeroifnull(F.sum(F.length("formatted")).over(preceding_window)).cast(
                "int"
            ),
        )
        .withColumn(
            "pieces",
            _assign_offsets(F.col("pieces"), F.col("offset") + F.length("header")),
        )
    )
    is_trained_role = F.col("role").eqNullSafe(trained_role)
    loss_parts = F.filter(
        "pieces", lambda part: is_trained_role & (part["type"] == "text")
    )
    turn = F.struct(
        "offset",
        "formatted",
        F.transform(loss_parts, lambda p: p.dropFields("type", "uri", "tokens")).alias(
            "loss_spans"
        ),
        F.filter("pieces", lambda part: part["type"] != "text").alias("attachments"),
    )
    chats = turns_with_offsets.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    tokens = F.aggregate(
        attachments, F.lit(0).cast("bigint"), lambda acc, x: acc + x["tokens"]
    )
    return chats.select(
        "conv_id",
        "segment",
        F.array_join(F.col("turns.formatted"), "").alias("formatted"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        attachments.alias("attachments"),
        tokens.alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and ``text``, keeping any placeholders."""

    def parse_turn(turn: Column) -> Column:
        inner = F.substring_index(turn, TURN_END, 1)
        indices = {"role": 1, "text": -1}
        fields = {
            name: unescape(F.substring_index(inner, CONTENT, i))
            for name, i in indices.items()
        }
        return F.struct(*alias_columns(fields))

    return F.transform(
        F.filter(F.split(formatted, TURN_START), lambda turn: turn != ""), parse_turn
    )


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each span in ``formatted``."""
    # UTF-32 is fixed-width, so a span can be sliced without scanning from the start. Prepend a
    # byte order mark (BOM) so that a leading U+FEFF in the text is not consumed as one.
    bom = F.lit("\ufeff".encode("utf-32-be"))

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return unescape(F.decode(F.concat(bom, span_bytes), "UTF-32"))

    encoded_once = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        encoded_once, lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s))
    )[0]


def _make_segment(part_type: str, text: Column, uri: Column, tokens: Column) -> Column:
    fields = {
        "type": F.lit(part_type),
        "uri": uri.cast("string"),
        "tokens": tokens.cast("bigint"),
    }
    return F.struct(*alias_columns({**fields, "text": text}))


def _positive_or_default(value: Column, default: float) -> Column:
    return F.when((value > 0) & (value < 2**31), value).otherwise(default)


def _assign_offsets(parts: Column, base_offset: Column) -> Column:
    """Replace the text of each rendered part with its ``start`` and ``end`` offsets."""

    def append_part(acc: Column, part: Column) -> Column:
        start = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["end"] + len(_PART_SEPARATOR), base_offset
        )
        span = part.withField("start", start).withField(
            "end", start + F.length(part["text"])
        )
        return F.concat(acc, F.array(span.dropFields("text")))

    schema = (
        "array<struct<type: string, uri: string, tokens: bigint, start: int, end: int>>"
    )
    return F.aggregate(parts, F.array().cast(schema), append_part)
