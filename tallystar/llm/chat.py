"""Render conversations as training text, once from each participant's perspective."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import SettingsError
from tallystar.llm.columns import null_safe_key, null_as_empty
from tallystar.llm.steps import materialize_step
from tallystar.operators.joins import lookup_join

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

# Fixed per-message overhead, so that empty messages also count toward a part's size limit.
_MESSAGE_BYTES = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, text, ``closing``, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    named_user: str = "user name="

    def defused(self, text: Column) -> Column:
        """Escape template markers in the text by inserting a space, to prevent message injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text

    def message(self, speaker: Column, text: Column, perspective: Column) -> Column:
        is_assistant = speaker.eqNullSafe(perspective)
        name = F.regexp_replace(F.coalesce(speaker, F.lit(UNKNOWN_SPEAKER)), r"\s", "_")
        role = (
            F.when(is_assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit(self.named_user), self.defused(name)))
        )
        return F.struct(
            F.concat(F.lit(self.opening), role, F.lit("\n")).alias("head"),
            F.concat(self.defused(text), F.lit(self.closing)).alias("body"),
            is_assistant.alias("is_own"),
        )


def render_speaker_perspectives(
    messages: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant.

    ``messages`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    Every speaker except ``system`` is a participant; the other participants appear as named users.
    Each output row has ``conv_id``, ``perspective``, the rendered ``text``, ``n_messages`` and a
    loss ``mask``. The mask covers the participant's texts and their closing markers, as code point
    spans from ``start`` (inclusive) to ``end`` (exclusive).

    A conversation normally fits in one part. It is split into chunks of ``part_turns`` turn
    numbers. Chunks larger than ``part_bytes`` are split by turn, and oversized turns by hash.
    Concatenating the parts ordered by ``first_turn`` (nulls last) and ``part`` reconstructs the
    full conversation.

    Messages are ordered by turn, with ties broken by speaker and text. Null turns sort last in the
    first chunk. Messages are deduplicated on all four columns. Null text is treated as empty, a
    null speaker becomes the user ``unknown`` and gets no perspective, and rows with a null
    ``conv_id`` form one conversation. Conversations without participants and empty input produce
    no rows. Other columns are ignored.
    """
    if part_turns < 1 or part_bytes < 1:
        raise SettingsError("a part of a conversation needs room for a turn")
    normalized = messages.select(
        "conv_id",
        null_safe_key(F.col("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.col(speaker_col).cast("string").alias("speaker"),
        null_as_empty("text").alias("text"),
    )
    participants = (
        normalized.where(F.col("speaker") != SYSTEM)
        .select("conversation", "conv_id", F.col("speaker").alias("perspective"))
        .distinct()
    )
    with_part_keys = _split_conversations(normalized, part_turns, part_bytes)
    # Join perspectives to the part keys alone, so the message text is shuffled only once.
    join_keys = ["conversation", "place"]
    perspectives = lookup_join(
        with_part_keys.select(*join_keys).distinct(), participants, "conversation"
    )
    message_struct = F.struct(F.isnull("turn"), "turn", "speaker", "text")
    parts = with_part_keys.groupBy(*join_keys).agg(
        F.sort_array(F.collect_set(message_struct)).alias("messages")
    )

    def render_message(message: Column) -> Column:
        return template.message(
            message["speaker"], message["text"], F.col("perspective")
        )

    def serialize_message(message: Column) -> Column:
        return F.concat(message["head"], message["body"], F.lit("\n"))

    return (
        parts.join(perspectives, join_keys)
        .withColumn("rendered", F.transform("messages", render_message))
        .select(
            "conv_id",
            "perspective",
            F.col("messages")[0]["turn"].alias("first_turn"),
            "place.part",
            F.size("messages").alias("n_messages"),
            F.array_join(F.transform("rendered", serialize_message), "").alias("text"),
            _assistant_spans(F.col("rendered")).alias("mask"),
        )
    )


def _split_conversations(
    messages: DataFrame, part_turns: int, part_bytes: int
) -> DataFrame:
    """Add ``place``, a grouping key that splits each conversation into parts of bounded size."""
    chunk_index = F.call_function("div", F.zeroifnull("turn"), F.lit(part_turns)).cast(
        "string"
    )
    messages = messages.withColumn(
        "stretch", F.concat_ws("/", chunk_index, "conversation")
    )
    size_bytes = F.octet_length("text").cast("long") + _MESSAGE_BYTES
    oversized_chunks = materialize_step(
        messages.select(
            "stretch", "turn", F.xxhash64("speaker", "text"), size_bytes.alias("size")
        )
        .distinct()
        .groupBy("stretch", "turn")
        .agg(F.sum("size").alias("size"))
        .groupBy("stretch")
        .agg(
            F.sum("size").alias("size"),
            F.ceil(F.max("size") / part_bytes).alias("parts"),
        )
        .where(F.col("size") > part_bytes)
    )
    part_key = F.struct(
        "stretch",
        F.when(F.isnotnull("parts"), F.col("turn")).alias("turn"),
        F.zeroifnull(F.pmod(F.xxhash64("speaker", "text"), F.col("parts"))).alias(
            "part"
        ),
    )
    return lookup_join(messages, oversized_chunks.rows, "stretch", "left").withColumn(
        "place", part_key
    )


def _assistant_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(message["head"])
        end = start + F.length(message["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(message["is_own"], F.array_append(acc["spans"], span))
        return F.struct(
            (end + 1).alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_state = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return F.aggregate(rendered, initial_state, accumulate_spans)["spans"]
