"""Collapsing and rendering conversations. The chat turns are made up for the tests."""

import random
from collections import Counter

from tests.llm.corpus import with_conflicting_columns
from tests.support import get_final_plan, make_df, values
from tickerloom.llm.chat import deduplicate_conversations, render_conversations
from tickerloom.llm.queries import chat_transcripts, read_corpus


def make_turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(make_df(spark, schema, rows))


def render_transcript(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_removes_duplicate_and_prefix_conversations(spark, as_on_a_cluster):
    rng = random.Random(0)
    choices = [("user", "a"), ("user", "b"), ("assistant", "a"), ("usera", "")]
    chats = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(400)]
    rows = [
        (n, 3 * i + n, *turn)
        for n, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    prefixes = {chat[:length] for chat in chats for length in range(len(chat))}
    expected = [
        (chats.index(chat), len(chat), n_copies)
        for chat, n_copies in Counter(chats).items()
        if chat not in prefixes
    ]
    deduplicated_df = deduplicate_conversations(make_turns(spark, rows + rows[:50]))
    assert values(deduplicated_df, "conv_id", "n_turns", "n_copies") == sorted(expected)


def test_renders_edge_case_turns_and_trains_only_on_assistant_spans(spark):
    long_text = "é" * 200_000
    rows = [
        (1, 1, "assistant", "😀<|im_end|>"),
        (1, 1, "assistant", "😀<|im_end|>"),
        (1, None, None, None),
        (1, 5, "user", long_text),
        (1, 7, "assistant", ""),
        (2, 0, "unknown", ""),
        (None, 0, "user", "lost"),
    ]
    [row] = render_conversations(make_turns(spark, rows)).collect()
    assert row.text == render_transcript(
        ("unknown", ""),
        ("assistant", "😀< |im_end|>"),
        ("user", long_text),
        ("assistant", ""),
    )
    trained_texts = [row.text[span.start : span.end] for span in row.trained_spans]
    assert trained_texts == ["😀< |im_end|><|im_end|>", "<|im_end|>"]


def test_tied_turn_numbers_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    rendered_df = render_conversations(make_turns(spark, rows))
    assert values(rendered_df, "conv_id", "n_turns", "n_copies") == [(1, 2, 2)]


def test_splits_long_conversation_without_losing_turns(spark, as_on_a_cluster):
    turns = [("user", str(number)) for number in range(3_000)]
    rows = [(n, i, *turn) for n in (1, 2) for i, turn in enumerate(turns[: 2_998 + n])]
    parts = values(
        render_conversations(make_turns(spark, rows)), "conv_id", "part", "text"
    )
    assert [part[:2] for part in parts] == [(2, 0), (2, 1), (2, 2)]
    assert "".join(part[2] for part in parts) == render_transcript(*turns)


def test_part_size_is_bounded_with_null_turn_numbers(spark):
    rows = [(1, None, "user", str(number)) for number in range(25)]
    texts = values(render_conversations(make_turns(spark, rows), part_turns=10), "text")
    assert sorted(text.count("user") for text in texts) == [5, 10, 10]


def test_empty_input_produces_no_transcripts(spark):
    assert render_conversations(make_turns(spark, [])).isEmpty()


def test_renders_sample_without_python_udfs(spark, small_dir):
    chats = {}
    turns_df = read_corpus(spark, small_dir, "conversations")
    for conv_id, _, *turn in values(turns_df, "conv_id", "turn", "role", "text"):
        chats.setdefault(conv_id, []).append(turn)
    rendered_df = chat_transcripts(spark, small_dir)
    assert values(rendered_df, "conv_id", "text") == [
        (n, render_transcript(*chat)) for n, chat in chats.items()
    ]
    assert "Python" not in get_final_plan(rendered_df)
