"""Build one training example per participant from multi-party conversations, using only DataFrame functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelab.llm.tables import materialize
from tastelab.operators.joins import skew_join
from tastelab.operators.running import with_row_number

SYSTEM_ROLE = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters. A message is rendered as ``start``, role, newline, text, ``end`` and newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape delimiters in ``text`` by inserting a space, so that they cannot open or close a message."""
        for delimiter in (self.start, self.end):
            text = F.replace(
                text, F.lit(delimiter), F.lit(f"{delimiter[0]} {delimiter[1:]}")
            )
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the others as named users.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the ``speaker`` column; other columns are ignored. Every
    speaker except ``system`` is a participant. Returns ``conv_id``, the participant as ``perspective``, ``part``,
    ``messages`` (``role``, ``name``, ``content`` and the loss mask ``train``), the rendered ``text``, ``loss_spans``
    and their total length ``n_loss_chars``. The spans are code point ranges [``start``, ``end``) that cover the
    participant's content and end delimiters.

    A conversation with more than ``turns_per_part`` turns is split into several rows, numbered by ``part`` from 0;
    concatenating their texts gives the full conversation. Turns are sorted by ``turn`` (nulls last), then by speaker
    and text. Duplicate rows are all rendered. Null text is treated as empty. A null speaker becomes a user named
    ``unknown`` and gets no perspective. Rows with a null ``conv_id`` form one conversation. Empty input and
    conversations without participants produce no rows.
    """
    if turns_per_part < 1:
        raise ValueError(f"turns_per_part must be at least 1, not {turns_per_part}.")
    template = template or ChatTemplate()
    utterance = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        F.col(speaker).cast("string").alias("speaker"),
        template.defuse(F.coalesce("text", F.lit(""))).alias("content"),
    )
    # Wrap the id in a struct to make it a null-safe join and grouping key.
    turns = turns.select(
        F.struct("conv_id").alias("conversation"), utterance.alias("said")
    )
    speakers = materialize(
        turns.groupBy(
            "conversation", F.col("said.speaker").alias("perspective")
        ).count()
    )
    parts = _assign_parts(turns, speakers, turns_per_part).groupBy(
        "conversation", "part"
    )
    dialogues = parts.agg(F.sort_array(F.collect_list("said")).alias("dialogue"))
    participants = speakers.filter(F.col("perspective") != SYSTEM_ROLE).drop("count")

    examples = skew_join(dialogues, participants, "conversation").select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.transform("dialogue", _build_message).alias("messages"),
    )
    rendered_messages = F.transform(
        "messages", lambda message: _render_message(message, template)
    )
    return (
        examples.withColumn("pieces", rendered_messages)
        .withColumns(
            {"text": F.array_join("pieces", ""), "loss_spans": _loss_spans(template)}
        )
        .withColumn(
            "n_loss_chars",
            F.expr(
                "aggregate(loss_spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .drop("pieces")
    )


def _assign_parts(
    turns: DataFrame, speakers: DataFrame, turns_per_part: int
) -> DataFrame:
    """Add the ``part`` column. Only long conversations need row numbers, which are computed across many tasks."""
    lengths = speakers.groupBy("conversation").agg(F.sum("count").alias("length"))
    long_ids = materialize(
        lengths.filter(F.col("length") > turns_per_part).select("conversation")
    )
    short_turns = skew_join(turns, long_ids, "conversation", "left_anti").withColumn(
        "part", F.lit(0)
    )
    long_turns = skew_join(turns, long_ids, "conversation", "left_semi").withColumn(
        "tie", F.monotonically_increasing_id()
    )
    numbered = with_row_number(long_turns, ["conversation"], ["said", "tie"], "number")
    return short_turns.union(
        numbered.selectExpr(
            "conversation", "said", f"int((number - 1) DIV {turns_per_part})"
        )
    )


def _build_message(said: Column) -> Column:
    is_assistant = said["speaker"].eqNullSafe(F.col("perspective"))
    is_system = said["speaker"].eqNullSafe(SYSTEM_ROLE)
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, SYSTEM_ROLE)
        .otherwise("user")
        .alias("role"),
        F.when(
            ~is_assistant & ~is_system,
            F.coalesce(said["speaker"], F.lit(UNKNOWN_SPEAKER)),
        ).alias("name"),
        said["content"].alias("content"),
        is_assistant.alias("train"),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    name = template.defuse(F.regexp_replace(message["name"], r"\s+", "_"))
    header = F.concat_ws(" name=", message["role"], name)
    return F.concat(
        F.lit(template.start),
        header,
        F.lit("\n"),
        message["content"],
        F.lit(f"{template.end}\n"),
    )


def _loss_spans(template: ChatTemplate) -> Column:
    header_length = len(f"{template.start}assistant\n")

    def accumulate_spans(acc: Column, message: Column) -> Column:
        offset, spans = acc["at"], acc["spans"]
        span = F.struct(
            (offset + header_length).alias("start"),
            (offset + message["length"] - 1).alias("end"),
        )
        spans = F.when(message["train"], F.array_append(spans, span)).otherwise(spans)
        return F.struct((offset + message["length"]).alias("at"), spans.alias("spans"))

    message_info = F.expr(
        "zip_with(pieces, messages, (text, m) -> named_struct('length', length(text), 'train', m.train))"
    )
    initial = F.expr(
        "cast((0, array()) AS struct<at: bigint, spans: array<struct<start: bigint, end: bigint>>>)"
    )
    return F.aggregate(
        message_info, initial, accumulate_spans, lambda acc: acc["spans"]
    )
