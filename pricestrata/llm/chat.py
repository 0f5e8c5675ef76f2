"""Format multimodal conversations as training text using only Spark SQL expressions.

Each turn is rendered as ``<|start|>ROLE<|message|>BODY<|end|>``. In the body, text is inlined and each image, audio
clip or document becomes a numbered placeholder such as ``<|image_1|>``. ``<|part|>`` separates consecutive text parts.

To prevent control token injection, a backslash is inserted after the opening bracket wherever a text or role contains
``<|``, or one of ``<s>``, ``</s>``, ``[INST]`` and ``[/INST]`` used by other chat templates. Sequences that already
look escaped get an extra backslash, so escaping is reversible. All other text is unchanged.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    flatten,
    format_string,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    sort_array,
    split_part,
    struct,
    transform,
    when,
)

from pricestrata.llm.columns import or_empty, words

START = "<|start|>"
MESSAGE = "<|message|>"
END = "<|end|>"
NEXT_TEXT = "<|part|>"
CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]))"

# Content part schema. ``type`` is text, image, audio or document; the last four fields give an attachment's size.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "ref": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
SEGMENT_KEY = ["conv_id", "segment"]


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[]){CONTROL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, rf"([<\[])\\{CONTROL_TOKEN_LOOKAHEAD}", "$1")


def to_text_parts(text: Column | str) -> Column:
    """Wrap a plain-text message in a single-element array of content parts."""
    return array(struct(lit("text").alias("type"), or_empty(text).alias("text")))


@dataclass(frozen=True)
class PartVisitor:
    """Render each type of content part and estimate its token count. Override methods for model-specific behaviour.

    An attachment whose size is missing or not a positive number defaults to ``unsized_tokens``.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    unsized_tokens: int = 256

    def visit(self, part: Column) -> Column:
        """Return a ``kind, text, ref, tokens`` struct. Null types are treated as text, unknown types as documents."""
        return (
            when(_is_text(part), self.visit_text(part))
            .when(part.type == "image", self.visit_image(part))
            .when(part.type == "audio", self.visit_audio(part))
            .otherwise(self.visit_document(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Escape the text and count one token per word."""
        return _make_piece(
            "text", escape(or_empty(part.text)), F.size(words(part.text))
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(_valid_size_or_null(pixels) / self.patch_pixels)
            for pixels in (part.width, part.height)
        )
        return self._attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        return self._attachment(
            "audio",
            part,
            ceil(_valid_size_or_null(part.seconds) * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return self._attachment(
            "document",
            part,
            _valid_size_or_null(part.pages).cast("bigint") * self.tokens_per_page,
        )

    def _attachment(self, kind: str, part: Column, n_tokens: Column) -> Column:
        return _make_piece(
            kind, lit(None), coalesce(n_tokens, lit(self.unsized_tokens)), part.ref
        )


def format_chats(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_turns: int = 1024
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts``. Parts are structs with any of the fields in ``PART_FIELDS``.

    Returns one row per conversation and ``segment`` of ``segment_turns`` turn numbers, so very long conversations are
    distributed across tasks. Concatenating the segments in order gives the full conversation. The output columns are:

    - ``n_turns`` and the ``formatted`` text;
    - ``loss_spans``: ``start`` (zero-based, in code points) and ``length`` of every ``assistant`` text part;
    - ``attachments``: ``placeholder, type, ref, start, tokens``, numbered by type within the segment;
    - ``expanded_tokens``: the total token count of all parts, plus one for each control token and role.

    Turns are ordered by turn number (nulls last), then by role and parts. Duplicate rows are kept as separate turns.
    A null role, text, part or ``parts`` array is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Long texts are not split or truncated. Other columns are dropped. Empty input returns an empty result.
    """
    normalised_turns = turns.select(
        col("conv_id").alias("conv_id"),
        call_function("div", col("turn").cast("bigint"), lit(segment_turns)).alias(
            "segment"
        ),
        col("turn").alias("turn"),
        or_empty("role").alias("role"),
        _normalise_parts(turns).alias("parts"),
    )
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    turn_no = row_number().over(
        segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    pieces = normalised_turns.withColumn("turn_no", turn_no).select(
        *SEGMENT_KEY,
        "turn_no",
        "role",
        posexplode(_build_turn_pieces(visitor)).alias("piece_no", "piece"),
    )
    pieces = pieces.select(*SEGMENT_KEY, "turn_no", "piece_no", "role", "piece.*")

    running_window = segment_window.orderBy("turn_no", "piece_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    kind = col("kind")
    is_attachment = ~col("kind").isin("text", "marker")
    running_counts = (
        when(kind == name, count_if(kind == name).over(running_window))
        for name in ("image", "audio", "document")
    )
    pieces = pieces.withColumn(
        "text",
        coalesce("text", format_string("<|%s_%d|>", kind, coalesce(*running_counts))),
    )
    pieces = pieces.withColumn("length", length("text").cast("bigint"))
    pieces = pieces.withColumn(
        "start", F.sum("length").over(running_window) - col("length")
    )

    def collect_ordered(value: Column, condition: Column = lit(True)) -> Column:
        return sort_array(
            collect_list(
                when(condition, struct("turn_no", "piece_no", value.alias("value")))
            )
        ).value

    attachment = struct(
        col("text").alias("placeholder"), kind.alias("type"), "ref", "start", "tokens"
    )
    return pieces.groupBy(*SEGMENT_KEY).agg(
        F.max("turn_no").cast("bigint").alias("n_turns"),
        concat_ws("", collect_ordered(col("text"))).alias("formatted"),
        collect_ordered(
            struct("start", "length"), (kind == "text") & (col("role") == "assistant")
        ).alias("loss_spans"),
        collect_ordered(attachment, is_attachment).alias("attachments"),
        F.sum("tokens").alias("expanded_tokens"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted segment into each turn's unescaped ``role`` and ``text``. Placeholders remain in the text."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(split_part(turn, lit(MESSAGE), lit(position)))
            for position in (1, 2)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(
            formatted, lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}"), 1
        ),
        parse_turn,
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return a segment's training target: the unescaped text of its loss spans, concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            formatted.substr((span.start + 1).cast("int"), span.length.cast("int"))
        )

    return concat_ws("", transform(loss_spans, extract_span))


def compute_chat_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and SHA-256 digests for reconciliation with the source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and ``loss_sha256`` hashes the output
    of :func:`extract_loss_text`. Segments are parsed before the shuffle, but each digest requires aggregating the
    whole conversation into one row.
    """
    parsed = segments.select(
        *SEGMENT_KEY,
        parse_turns("formatted").alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").alias("chars"),
        F.size("attachments").alias("n_attachments"),
        "expanded_tokens",
    )

    def concat_segments(text: Column) -> Column:
        ordered = sort_array(
            collect_list(struct(isnull("segment"), "segment", text.alias("text")))
        )
        return concat_ws("", ordered.text)

    turns_text = concat_ws(
        "",
        transform(
            "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
        ),
    )
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        sha2(concat_segments(turns_text), 256).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        sha2(concat_segments(col("loss")), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_attachments").alias("n_attachments"),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )


def _is_text(part: Column) -> Column:
    return coalesce(part.type, lit("text")) == "text"


def _make_piece(
    kind: str, text: Column, n_tokens: Column, ref: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        text.cast("string").alias("text"),
        lit(ref).cast("string").alias("ref"),
        n_tokens.cast("bigint").alias("tokens"),
    )


def _valid_size_or_null(size: Column) -> Column:
    """Return ``size`` if 0 < size < 2**31, else null. This also rejects NaN, which Spark orders above infinity."""
    return when((size > 0) & (size < 2**31), size)


def _normalise_parts(turns: DataFrame) -> Column:
    input_fields = {
        name.lower()
        for name in turns.select("parts").schema[0].dataType.elementType.names
    }

    def conform_to_schema(part: Column) -> Column:
        fields = {
            name: part[name] if name in input_fields else lit(None)
            for name in PART_FIELDS
        }
        return struct(
            *(
                value.try_cast(PART_FIELDS[name]).alias(name)
                for name, value in fields.items()
            )
        )

    return coalesce(transform("parts", conform_to_schema), array())


def _build_turn_pieces(visitor: PartVisitor) -> Column:
    parts = col("parts")

    def build_part_pieces(part: Column, index: Column) -> Column:
        needs_separator = (index > 0) & _is_text(part) & _is_text(get(parts, index - 1))
        return array(
            when(needs_separator, _make_piece("marker", lit(NEXT_TEXT), lit(1))),
            visitor.visit(part),
        )

    header = _make_piece(
        "marker", concat(lit(START), escape(col("role")), lit(MESSAGE)), lit(3)
    )
    body = array_compact(flatten(transform(parts, build_part_pieces)))
    return concat(array(header), body, array(_make_piece("marker", lit(END), lit(1))))
