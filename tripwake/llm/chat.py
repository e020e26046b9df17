"""Format conversations of typed content parts for training, using only native Spark expressions.

Each turn is rendered as `<turn><role>user</role>...</turn>` followed by a newline. Its parts appear
in order between the tags: text is inlined, while images, audio and documents become placeholders
such as `<image/>`. In text and roles, `&` is escaped as `&amp;` and `<` as `&lt;`, which prevents
tag injection and lets all text round-trip.

Turns are ordered by turn number, nulls last, with ties broken by role and content. Duplicate rows
are kept. A null role, text or parts array is treated as empty. Rows with a null `conv_id` form one
regular conversation. Other columns are ignored. Text is never truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    floor,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
)

from tripwake.functions.columns import ColumnOrName, as_column
from tripwake.operators.joins import lookup_join
from tripwake.storage.scratch import materialize

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_TURN_OPEN = "<turn><role>"
_ROLE_CLOSE = "</role>"
_TURN_CLOSE = "</turn>\n"
_SPECIAL_TOKENS_PER_TURN = 4
_CHUNK_CHARS = 1024


def content_part(part_type: str, **fields: ColumnOrName) -> Column:
    """Build a content part struct of the given type. Omitted `PART_FIELDS` are null."""
    values = {
        "type": lit(part_type),
        **{name: as_column(value) for name, value in fields.items()},
    }
    cols = (
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return struct(*cols)


def escape(text: Column) -> Column:
    escaped = replace(coalesce(text, lit("")), lit("&"), lit("&amp;"))
    return replace(escaped, lit("<"), lit("&lt;"))


def unescape(text: Column) -> Column:
    return replace(replace(text, lit("&lt;"), lit("<")), lit("&amp;"), lit("&"))


def words_and_signs(text: Column) -> Column:
    """Estimate the token count without a tokenizer by counting words and symbols."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]+|\S"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of content part and computes how many tokens it expands to.

    A part with a null type is treated as text. An unknown type keeps its URI and is rendered as a
    one-token `<attachment/>`. An attachment of unknown size counts as one tile, second or page.
    To support another type, subclass this class and add a `visit_<type>` method.
    """

    text_tokens: Callable[[Column], Column] = words_and_signs
    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 512

    def visit(self, part: Column) -> Column:
        part_type = coalesce(part["type"], lit("text"))
        rendered = self.placeholder("attachment", part, lit(1))
        for method in filter(lambda name: name.startswith("visit_"), dir(self)):
            matches_type = part_type == method.removeprefix("visit_")
            rendered = when(matches_type, getattr(self, method)(part)).otherwise(
                rendered
            )
        return rendered

    def visit_text(self, part: Column) -> Column:
        n_tokens = coalesce(self.text_tokens(part["text"]), lit(0))
        return _build_rendered_part("text", escape(part["text"]), lit(None), n_tokens)

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return self.placeholder("image", part, tiles_x * tiles_y * self.tokens_per_tile)

    def visit_audio(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["seconds"]) * self.tokens_per_second
        return self.placeholder("audio", part, n_tokens)

    def visit_document(self, part: Column) -> Column:
        n_tokens = _ceil_units(part["pages"]) * self.tokens_per_page
        return self.placeholder("document", part, n_tokens)

    def placeholder(self, part_type: str, part: Column, n_tokens: Column) -> Column:
        return _build_rendered_part(
            part_type, lit(f"<{part_type}/>"), part["uri"], n_tokens
        )


def _ceil_units(amount: Column) -> Column:
    return when(amount.between(1, 2**31), ceil(amount)).otherwise(1)


def _build_rendered_part(
    part_type: str, rendered: Column, uri: Column, n_tokens: Column
) -> Column:
    return struct(
        rendered.alias("shown"),
        lit(part_type).alias("type"),
        uri.cast("string").alias("uri"),
        n_tokens.cast("long").alias("n_tokens"),
    )


def _shift_spans(spans: Column, offset: Column) -> Column:
    return transform(
        spans, lambda span: span.withField("start", span["start"] + offset)
    )


def _format_turns(
    turns_df: DataFrame, visitor: PartVisitor, trained_roles: Sequence[str]
) -> DataFrame:
    """Render each turn separately, with span offsets relative to the start of the turn."""
    rendered_df = turns_df.select(
        "conv_id",
        "turn",
        "role",
        concat(lit(_TURN_OPEN), escape(col("role")), lit(_ROLE_CLOSE)).alias("head"),
        transform(coalesce("parts", array()), visitor.visit).alias("parts"),
    )
    starts_sql = """aggregate(parts, array(bigint(length(head))),
        (so_far, part) -> array_append(so_far, element_at(so_far, -1) + length(part.shown)))"""
    spans_sql = """transform(parts, (part, i) -> struct(starts[i] AS start,
        length(part.shown) AS length, part.type AS type, part.uri AS uri,
        part.n_tokens AS n_tokens))"""
    text_spans_sql = """transform(filter(spans, span -> span.type = 'text' AND span.length > 0),
        span -> struct(span.start AS start, span.length AS length))"""
    n_tokens_sql = f"aggregate(parts, {_SPECIAL_TOKENS_PER_TURN}L, (total, part) -> total + part.n_tokens)"
    role_tokens = coalesce(visitor.text_tokens(col("role")), lit(0))
    loss_spans = when(col("role").isin(*trained_roles), expr(text_spans_sql)).otherwise(
        array()
    )
    spans_df = rendered_df.withColumn("starts", expr(starts_sql)).withColumn(
        "spans", expr(spans_sql)
    )
    return spans_df.select(
        "conv_id",
        "turn",
        concat("head", array_join("parts.shown", ""), lit(_TURN_CLOSE)).alias("text"),
        loss_spans.alias("loss_spans"),
        expr("filter(spans, span -> span.type != 'text') AS attachments"),
        lit(1).alias("n_turns"),
        (expr(n_tokens_sql) + role_tokens).alias("n_tokens"),
    )


def _concat_by_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Concatenate the formatted rows of each key, ordered by `order_col`, in a single shuffle."""
    window = Window.partitionBy(keys).orderBy(
        asc_nulls_last(order_col), "text", "attachments"
    )
    end_offset = F.sum(length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span_cols = ("loss_spans", "attachments")
    shifted_spans = (
        _shift_spans(col(name), col("start")).alias(name) for name in span_cols
    )
    return (
        df.withColumn("start", end_offset - length("text"))
        .groupBy(keys)
        .agg(
            sort_array(collect_list(struct("start", "text", *shifted_spans))).alias(
                "pieces"
            ),
            F.sum("n_turns").alias("n_turns"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .select(
            *keys,
            array_join("pieces.text", "").alias("text"),
            *(flatten(f"pieces.{name}").alias(name) for name in span_cols),
            "n_turns",
            "n_tokens",
        )
    )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    segment_turns: int = 128,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `content_part`).

    Each output row is one conversation `segment` covering `segment_turns` consecutive turn numbers,
    which spreads very long conversations across tasks. `is_whole` flags the common single-segment
    case. Each row contains `text`, `loss_spans` (the text parts of `trained_roles`), the ordered
    `attachments` with their `uri`, `n_turns`, and `n_tokens` after placeholder expansion. Spans
    have a zero-based `start` and a `length`, both in code points.
    """
    segment = floor(col("turn") / segment_turns)
    join_key = struct("conv_id").alias("key")
    sort_key = coalesce(segment, lit(float("inf")))
    flags_df = turns_df.groupBy(join_key).agg(
        (F.min(sort_key) == F.max(sort_key)).alias("is_whole")
    )
    multi_segment_df = materialize(flags_df.where("NOT is_whole"), "divided")
    formatted_df = _format_turns(turns_df, visitor, trained_roles).select("*", join_key)
    joined_df = lookup_join(
        formatted_df, multi_segment_df, ["key"], salt_by="turn"
    ).fillna({"is_whole": True})
    keys = ["conv_id", "segment", "is_whole"]
    return _concat_by_key(joined_df.withColumn("segment", segment), keys, "turn")


def merge_conversation_segments(segments_df: DataFrame) -> DataFrame:
    """Merge segments into one row per conversation. Each conversation must fit in a single row."""
    merged_df = _concat_by_key(
        segments_df.where("NOT is_whole"), ["conv_id"], "segment"
    )
    return segments_df.where("is_whole").select(merged_df.columns).union(merged_df)


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped `role` and `text` fields."""

    def parse_turn(turn: Column) -> Column:
        role, body = (split_part(turn, lit(_ROLE_CLOSE), lit(n)) for n in (1, 2))
        role = substr(role, lit(len(_TURN_OPEN) + 1))
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return transform(array_remove(split(text, _TURN_CLOSE), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by the loss mask.

    Indexing by code point scans from the start of a string, so the text is chunked first.
    """

    def concat_spans(chunks: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_chunk, n_chunks = (
                (span[name] / _CHUNK_CHARS).cast("int") for name in ("start", "length")
            )
            chunk_text = array_join(F.slice(chunks, first_chunk + 1, n_chunks + 2), "")
            return substr(chunk_text, span["start"] % _CHUNK_CHARS + 1, span["length"])

        return array_join(transform(loss_spans, extract_span), "")

    chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    return unescape(transform(array(chunks), concat_spans)[0])


def audit_conversations(segments_df: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from the formatted text and its loss mask.

    These verify that formatting neither dropped nor added content. Segments are parsed in parallel;
    only the digests, which cannot be partially aggregated, need a whole conversation in one row.
    """
    turn_texts = transform(
        parse_turns(col("text")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    loss_text = extract_loss_text(col("text"), col("loss_spans"))
    parsed_df = segments_df.withColumns(
        {"turns": turn_texts, "loss": loss_text}
    ).selectExpr(
        *("conv_id", "segment", "is_whole", "bigint(size(turns)) AS n_turns"),
        *(
            "array_join(turns, '') AS turns",
            "loss",
            "bigint(length(text)) AS formatted_chars",
        ),
    )
    sorted_segments = sort_array(
        collect_list(expr("struct(segment IS NULL, segment, turns, loss)"))
    )
    merged = parsed_df.where("NOT is_whole").groupBy("conv_id")
    merged = merged.agg(
        *(
            array_join(sorted_segments[name], "").alias(name)
            for name in ("turns", "loss")
        ),
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
    )
    return merged.union(parsed_df.where("is_whole").select(merged.columns)).selectExpr(
        *("conv_id", "n_turns", "sha2(turns, 256) AS turns_sha256"),
        *("bigint(length(loss)) AS loss_chars", "sha2(loss, 256) AS loss_sha256"),
        "formatted_chars",
    )
