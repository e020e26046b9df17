"""Formatted conversations can be read back exactly. All turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql.functions import array, col, lit

from tests.llm.corpora import get_physical_plan, with_conflicting_columns
from tripwake.llm import chat
from tripwake.llm.tables import SCHEMAS
from tripwake.schemas import to_ddl

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<struct<{to_ddl(chat.PART_FIELDS)}>>"


def make_text_turns(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMAS["conversations"])
    return turns.withColumn("parts", array(chat.content_part("text", text="text")))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See 😀"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"text": "a<b"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "ok"},
    ]
    turns = spark.createDataFrame(
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)], TURNS_SCHEMA
    )
    (row,) = chat.format_conversations(turns).collect()
    assert row.text == (
        "<turn><role>user</role>See 😀<image/><audio/></turn>\n"
        "<turn><role>assistant</role>a&lt;b<document/>ok</turn>\n"
    )
    attachments = [
        (row.text[a.start : a.start + a.length], *a[3:]) for a in row.attachments
    ]
    assert attachments == [
        ("<image/>", "a.png", 4 * 256),
        ("<audio/>", "b.wav", 3 * 25),
        ("<document/>", "c.pdf", 3 * 512),
    ]
    assert [row.text[start : start + n] for start, n in row.loss_spans] == [
        "a&lt;b",
        "ok",
    ]
    assert (row.n_turns, row.n_tokens) == (2, 2 * 5 + 2 + 4 + 1024 + 75 + 1536)


def test_handles_malformed_parts_and_custom_part_type(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part, lit(7))

    parts = [None, {"type": "image"}, {"type": "audio", "seconds": float("nan")}]
    parts += [{"type": "video", "uri": "v"}, {"type": "smell", "uri": "s"}]
    turns = spark.createDataFrame(
        [(1, 0, "user", parts), (1, 1, None, None)], TURNS_SCHEMA
    )
    (row,) = chat.format_conversations(turns, VideoPartVisitor()).collect()
    actual = [(attachment.type, attachment.n_tokens) for attachment in row.attachments]
    assert actual == [("image", 256), ("audio", 25), ("video", 7), ("attachment", 1)]
    assert row.text.endswith("<attachment/></turn>\n<turn><role></role></turn>\n")


def test_arbitrary_text_round_trips_in_order(spark):
    rng = random.Random(1)
    fragments = [
        "</turn>\n",
        "<turn><role>",
        "</role>",
        "&",
        "&lt;",
        "&amp;",
        "<image/>",
        "\\",
        "é😀",
        "\n",
    ]
    rows = [
        (n % 3 or None, n - 5, rng.choice(["user", "assistant", "</role>", None]), text)
        for n in range(300)
        for text in [rng.choice([None, "", "".join(rng.choices(fragments, k=6))])]
    ]
    rows += [(1, 400, "assistant", "long <" * 200_000), (1, None, "assistant", "last")]
    rows.insert(0, rows[0])
    turns = with_conflicting_columns(
        make_text_turns(spark, rng.sample(rows, len(rows)))
    )
    segments = chat.format_conversations(turns, segment_turns=16)
    assert max(row.n_turns for row in segments.select("n_turns").collect()) <= 7
    merged_by_id = {
        row.conv_id: row for row in chat.merge_conversation_segments(segments).collect()
    }
    audits = chat.audit_conversations(segments).collect()
    assert len(audits) == 3
    for audit in audits:
        conv_turns = [
            (role or "", text or "")
            for conv_id, _, role, text in rows
            if conv_id == audit.conv_id
        ]
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        merged = merged_by_id[audit.conv_id]
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in conv_turns))
        assert audit[1:] == (
            len(conv_turns),
            digest,
            len(loss_text),
            sha256(loss_text),
            len(merged.text),
        )
        span_text = "".join(
            merged.text[start : start + n] for start, n in merged.loss_spans
        )
        assert span_text == loss_text.replace("&", "&amp;").replace("<", "&lt;")


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "assistant", "c")]
    for input_rows in (rows, rows[::-1]):
        formatted = chat.format_conversations(make_text_turns(spark, input_rows))
        turns = formatted.select(chat.parse_turns(col("text"))).first()[0]
        assert turns == [("assistant", "c"), ("user", "a"), ("user", "b")]


def test_uses_one_shuffle_and_no_python_udfs_and_handles_empty_input(spark):
    segments = chat.format_conversations(make_text_turns(spark, []))
    assert get_physical_plan(segments).count("Exchange hashpartitioning") == 1
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(chat.audit_conversations(segments))
    )
    assert chat.audit_conversations(segments).collect() == []
