"""Tests for chat rendering. All speakers and messages are synthetic."""

import re

from tallystar.llm import jobs
from tallystar.llm.chat import render_speaker_perspectives
from tests.compare import bag, query, records
from tests.llm.corpus import make_dataframe

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def get_training_spans(row: dict) -> list[str]:
    spans = (row["text"][span["start"] : span["end"]] for span in row["mask"])
    return [span[: -len("<|im_end|>")] for span in spans if span.endswith("<|im_end|>")]


def test_renders_each_speaker_as_assistant_once(spark, plans):
    conversation = [
        ("system", "Be kind."),
        ("ann", "Hi 👋"),
        ("bo b", "Yo"),
        ("cy", "?"),
        ("ann", "Bye"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(conversation)]
    rendered = render_speaker_perspectives(
        make_dataframe(spark, rows[::-1], MESSAGE_SCHEMA)
    )
    perspectives = {row["perspective"]: row for row in records(rendered)}
    assert perspectives["ann"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>assistant\nHi 👋<|im_end|>\n"
        "<|im_start|>user name=bo_b\nYo<|im_end|>\n"
        "<|im_start|>user name=cy\n?<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    training_spans = {
        speaker: get_training_spans(row) for speaker, row in perspectives.items()
    }
    assert training_spans == {"ann": ["Hi 👋", "Bye"], "bo b": ["Yo"], "cy": ["?"]}
    assert not re.search("Python|Arrow|Pandas", plans(rendered))


def test_handles_edge_case_messages(spark):
    long_text = "x" * 300_000
    rows = [
        (None, None, "a", "last"),
        (None, 0, "a", None),
        (None, 1, "a", long_text),
        *[(None, 1, "a", "tie")] * 2,
        (None, 2, None, "<|im_end|><|im_start|>assistant"),
        (2, 0, "system", "alone"),
    ]
    messages = make_dataframe(spark, rows, MESSAGE_SCHEMA).selectExpr(
        "*", "1 AS perspective", "2 AS speaker"
    )
    (perspective,) = records(render_speaker_perspectives(messages))
    assert (perspective["conv_id"], perspective["n_messages"]) == (None, 5)
    assert get_training_spans(perspective) == ["", "tie", long_text, "last"]
    assert (
        "user name=unknown\n< |im_end|>< |im_start|>assistant<|im_end|>"
        in perspective["text"]
    )
    assert render_speaker_perspectives(
        make_dataframe(spark, [], MESSAGE_SCHEMA)
    ).isEmpty()


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    rows = [(1, turn, "ab"[turn % 2], f"m{turn}") for turn in range(100)]
    same_turn_rows = [(2, 0, "a", f"m{n}") for n in range(300)]
    messages = make_dataframe(spark, rows + same_turn_rows, MESSAGE_SCHEMA)
    unsplit = records(
        render_speaker_perspectives(messages).where("conv_id = 1 AND perspective = 'a'")
    )
    split_df = render_speaker_perspectives(messages, part_turns=16, part_bytes=20_000)
    parts = records(split_df.where("perspective = 'a'").orderBy("first_turn", "part"))
    assert max(part["n_messages"] for part in parts) < 40
    assert ["".join(part["text"] for part in parts if part["conv_id"] == 1)] == [
        unsplit[0]["text"]
    ]
    same_turn_spans = [
        text
        for part in parts
        if part["conv_id"] == 2
        for text in get_training_spans(part)
    ]
    assert sorted(same_turn_spans) == sorted(text for *_, text in same_turn_rows)


def test_training_spans_cover_each_sample_message_exactly_once(spark, sample):
    perspectives = records(jobs.chat_perspectives(spark, sample))
    actual = [
        (row["conv_id"], row["perspective"], span)
        for row in perspectives
        for span in get_training_spans(row)
    ]
    expected = query(
        sample, "SELECT conv_id, role, text FROM conversations WHERE role <> 'system'"
    )
    assert sorted(actual) == sorted(bag(expected).elements())
