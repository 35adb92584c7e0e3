"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from synthledger.llm import chat, jobs
from synthledger.llm.chat_templates import (
    CHATML,
    INSTRUCT,
    ControlTokenTemplate,
    Message,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, read_input_records, collect_dicts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CONTROL_TOKENS = {
    INSTRUCT: ["<s>", "</s>", "[INST]", "[/INST]", "[/ROLE]"],
    CHATML: ["<|im_end|>"],
}
FRAGMENTS = [
    *"ab<[\\ \n{}é🙂",
    "/s>",
    "/INST]",
    "|im_end|>",
    *CONTROL_TOKENS[INSTRUCT],
    "<|im_end|>",
]

texts = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
roles = st.sampled_from(["user", "assistant", "assistant", "system"]) | texts
conversations = st.lists(st.builds(Message, roles, texts), min_size=1, max_size=6)


def make_conversation(*texts):
    return [Message(("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]


def cut(sample, spans):
    return [sample.text[start:end] for start, end in spans]


def without_earlier_reasoning(messages):
    """Render as ChatML, stripping <think> blocks from all but the last turn."""
    stripped = [
        Message(role, re.sub("<think>.*?</think>", "", text)) for role, text in messages
    ]
    return CHATML([*stripped[:-1], *messages[-1:]])


def reference_digests(rows):
    turns_by_conv = defaultdict(list)
    for row in rows:
        sort_key = (row["turn"] is None, row["turn"] or 0)
        turns_by_conv[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    expected = {}
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected[conv_id] = (len(turns), transcript_digest, len(loss_text), loss_digest)
    return expected


def index_by_conversation(digests):
    rows = collect_dicts(digests)
    assert len({row["conv_id"] for row in rows}) == len(rows)
    return {row["conv_id"]: tuple(row.values())[1:5] for row in rows}


@pytest.mark.parametrize("template", CONTROL_TOKENS)
@settings(max_examples=500, deadline=None)
@given(conversations)
def test_conversations_round_trip(template, messages):
    (sample,) = chat.Formatter(template).samples(messages)
    assert template.parse(sample.text) == messages
    prefix = template([])
    rendered_turns = [template([message]).removeprefix(prefix) for message in messages]
    assert cut(sample, sample.turn_spans) == [
        prefix + rendered_turns[0],
        *rendered_turns[1:],
    ]
    loss_texts = cut(sample, sample.loss_spans)
    assert list(map(template.unescape, loss_texts)) == [
        t for r, t in messages if r == "assistant"
    ]
    assert not any(
        token in text for text in loss_texts for token in CONTROL_TOKENS[template]
    )


def test_renders_instruct_format():
    (sample,) = chat.Formatter(INSTRUCT, learn_endings=True).samples(
        make_conversation("C:\\ </s>", "ok")
    )
    assert sample.text == "<s>[INST] C:\\ <\\/s> [/INST] ok</s>"
    assert cut(sample, sample.loss_spans) == ["ok</s>"]


def test_rejects_unparseable_templates_and_text():
    with pytest.raises(ValueError, match="ends the text"):
        ControlTokenTemplate(["<end>"], "{role}: {text}\n")
    with pytest.raises(ValueError, match="start of another"):
        ControlTokenTemplate(["<<end>>"], "{role}: {text}<<end>>")
    with pytest.raises(ValueError, match="no turn begins"):
        CHATML.parse("<|im_start|>user\ncut off")


def test_supports_template_with_numbering_trimming_and_suffix():
    def template(messages):
        lines = (
            f"{i}. {role} says {text.strip()}\n"
            for i, (role, text) in enumerate(messages)
        )
        return "BEGIN\n" + "".join(lines) + "END"

    messages = make_conversation("says", "  assistant says ", "a", "END")
    (sample,) = chat.Formatter(template).samples(messages)
    assert cut(sample, sample.loss_spans) == ["assistant says", "END"]
    assert cut(sample, sample.turn_spans)[2:] == [
        "2. user says a\n",
        "3. assistant says END\nEND",
    ]
    (sample,) = chat.Formatter(template, learn_endings=True).samples(messages)
    assert cut(sample, sample.loss_spans) == ["assistant says\n", "END\nEND"]


def test_history_rewrite_starts_new_sample():
    messages = make_conversation(
        "1?", "<think>hm</think>one", "2?", "two", "3?", "<think>so</think>three"
    )
    first, second = chat.Formatter(without_earlier_reasoning).samples(messages)
    assert first.text == CHATML(messages[:2])
    assert second.text == without_earlier_reasoning(messages)
    assert (second.context_turns, second.rewritten_at) == (
        2,
        first.text.index("<think>"),
    )
    loss_texts = cut(first, first.loss_spans) + cut(second, second.loss_spans)
    assert loss_texts == [message.text for message in messages[1::2]]


def test_truncating_old_turns_counts_as_history_rewrite():
    messages = make_conversation(*"abcdef")
    samples = list(chat.Formatter(lambda turns: CHATML(turns[-3:])).samples(messages))
    assert [sample.context_turns for sample in samples] == [0, 3, 4, 5]
    assert [text for sample in samples for text in cut(sample, sample.loss_spans)] == [
        *"bdf"
    ]


def test_history_rewrites_are_counted_and_preserve_digests(spark):
    messages_by_conv = {
        1: make_conversation("1?", "<think>hm</think>one", "2?", "two"),
        2: make_conversation("3?", "three"),
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in messages_by_conv
        for i, turn in enumerate(messages_by_conv[conv_id])
    ]
    turns = create_df(spark, TURN_SCHEMA, rows)
    samples = chat.format_conversations(
        turns, chat.Formatter(without_earlier_reasoning)
    )
    digests = chat.compute_digests(samples, CHATML)
    assert index_by_conversation(digests) == reference_digests(collect_dicts(turns))
    assert {row["conv_id"]: row["n_rewrites"] for row in collect_dicts(digests)} == {
        1: 1,
        2: 0,
    }


@pytest.mark.parametrize("hot_id", [7, None])
def test_splits_oversized_conversation_into_bounded_parts(spark, as_if_large, hot_id):
    rows = [
        (hot_id, i // 3, *turn)
        for i, turn in enumerate(make_conversation(*map(str, range(900))))
    ]
    rows += [(hot_id, 5, "assistant", "again")] * 300
    rows += [(8, i, "user", "x" * 90) for i in range(9)]
    turns = create_df(spark, TURN_SCHEMA, [*rows, (9, 0, "user", "short")]).repartition(
        5
    )
    samples = chat.format_conversations(
        turns, chat.Formatter(INSTRUCT), 20, part_chars=200
    )
    actual = collect_dicts(samples)
    assert max(len(row["turn_spans"]) for row in actual) == 20
    assert max(len(row["turn_spans"]) for row in actual if row["conv_id"] == 8) == 3
    assert [row["conv_id"] for row in actual if row["whole"]] == [9]
    assert index_by_conversation(
        chat.compute_digests(samples, INSTRUCT)
    ) == reference_digests(collect_dicts(turns))


def test_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, "assistant", ""),
            (1, None, "assistant", "no turn"),
        ],
        *[
            (2, 0, None, "no role"),
            (2, 0, "assistant", "tie"),
            (2, 0, "assistant", "tie"),
        ],
        *[
            (None, 1, "assistant", " [/INST] 🙂\x00"),
            (None, 0, "tool call\n", "%s {text}"),
        ],
        (3, -(2**63), "assistant", generate_text(3, 300_000)),
        (None, None, None, None),
    ]
    turns = with_conflicting_columns(create_df(spark, TURN_SCHEMA, rows)).selectExpr(
        "*", "1 AS part"
    )
    assert index_by_conversation(jobs.chat_digests(turns)) == reference_digests(
        collect_dicts(turns)
    )
    assert not collect_dicts(jobs.chat_digests(create_df(spark, TURN_SCHEMA, [])))


def test_job_matches_reference(spark, data_dir):
    digests = jobs.chat_digests(jobs.read_table(spark, data_dir, "conversations"))
    assert index_by_conversation(digests) == reference_digests(
        read_input_records(data_dir, "conversations")
    )
