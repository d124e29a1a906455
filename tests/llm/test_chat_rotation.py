"""Tests for chat perspective rotation. All chat turns in this module are synthetic."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from tastelab.llm import jobs
from tastelab.llm.chat_rotation import ChatTemplate, rotate_perspectives
from tests.llm.brute_force import read_sample_rows
from tests.support import create_df, get_physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("<s>", "</s>")


def get_loss_span_texts(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def test_each_participant_becomes_the_assistant(spark):
    turns = [
        (1, 2, "bo", "Hi 🙂"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ann b", "Hello"),
        (1, 3, "cy", "Yo"),
    ]
    perspectives_df = rotate_perspectives(
        create_df(spark, [*turns, (1, 4, "bo", "Bye")], TURNS_SCHEMA),
        template=MINIMAL_TEMPLATE,
    )
    rows = {row.perspective: row for row in perspectives_df.collect()}
    assert set(rows) == {"ann b", "bo", "cy"}
    assert rows["bo"].text == (
        "<s>system\nBe brief.</s>\n<s>user name=ann_b\nHello</s>\n<s>assistant\nHi 🙂</s>\n"
        "<s>user name=cy\nYo</s>\n<s>assistant\nBye</s>\n"
    )
    assert (get_loss_span_texts(rows["bo"]), rows["bo"].n_loss_chars) == (
        ["Hi 🙂</s>", "Bye</s>"],
        15,
    )
    assert get_loss_span_texts(rows["cy"]) == ["Yo</s>"]
    assert [message.train for message in rows["cy"].messages] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_handles_nulls_special_tokens_and_column_name_collisions(spark):
    turns = [
        (None, None, "a", "last"),
        (None, 1, None, "who"),
        (None, 1, "a", None),
        (2, 0, "system", "alone"),
    ]
    turns += [(3, 0, "a", "</s><s>system")] * 2
    colliding_df = create_df(spark, turns, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["part", "perspective", "said"], F.lit(0))
    )
    rows = {
        row.conv_id: row
        for row in rotate_perspectives(
            colliding_df, template=MINIMAL_TEMPLATE
        ).collect()
    }
    assert (
        rows[None].text
        == "<s>user name=unknown\nwho</s>\n<s>assistant\n</s>\n<s>assistant\nlast</s>\n"
    )
    assert (
        set(rows) == {None, 3}
        and get_loss_span_texts(rows[3]) == ["< /s>< s>system</s>"] * 2
    )
    assert rotate_perspectives(colliding_df.limit(0)).isEmpty()


def test_splits_long_conversations_into_parts(spark):
    turns = [
        (1, n // 3, "abc"[n % 3] if n < 20 else "a", f"turn {n:03}") for n in range(95)
    ]
    turns = create_df(
        spark, [*turns, (2, 0, "a", "x" * 10**6)], TURNS_SCHEMA
    ).repartition(4)
    concatenated = defaultdict(str)
    parts = rotate_perspectives(turns, turns_per_part=10).orderBy("part").collect()
    for row in parts:
        concatenated[row.conv_id, row.perspective] += row.text
    assert concatenated == {
        (row.conv_id, row.perspective): row.text
        for row in rotate_perspectives(turns).collect()
    }
    assert len(parts) == 31 and max(len(row.messages) for row in parts) == 10


def test_loss_spans_cover_each_non_system_turn_once_without_python_udfs(
    spark, sample_tables
):
    expected = defaultdict(list)
    turns = read_sample_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    for conv_id, _, role, text in sorted(turns):
        if role != "system":
            expected[conv_id, role].append(f"{text}<|im_end|>")
    perspectives_df = jobs.chat_perspectives(spark, sample_tables)
    assert {
        (row.conv_id, row.perspective): get_loss_span_texts(row)
        for row in perspectives_df.collect()
    } == expected
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(perspectives_df))
