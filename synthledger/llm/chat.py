"""Format conversations for training with any chat template, with turn spans and a loss mask.

The template is treated as a black box from messages to text. It renders successively longer
prefixes of a conversation, and the text that each output adds to the previous one is that turn's
span. The message text within the span is located by substituting a probe string and diffing.

Some templates rewrite history, for example by removing the reasoning from earlier responses, which
invalidates the spans found so far. In that case the current sample ends and a new one begins, so
each response still contributes to the loss once, with exactly its original context.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from synthledger.llm.batches import use_small_batches, valid_utf8_text
from synthledger.llm.chat_templates import ControlTokenTemplate, Message
from synthledger.llm.corpus import stored
from synthledger.operators.joins import skew_aware_join
from synthledger.operators.ranking import running_total

Template = Callable[[Sequence[Message]], str]
Span = tuple[int, int]

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_SAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "context_turns": pa.int32(),
        "rewritten_at": pa.int32(),
        "turn_spans": _SPANS_TYPE,
        "loss_spans": _SPANS_TYPE,
    }
)
_MESSAGE_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_PARSED_SAMPLE_TYPE = pa.struct(
    {"turns": pa.list_(_MESSAGE_TYPE), "learnt": pa.string()}
)
_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_rewrites": pa.int64(),
    }
)
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_rewrites")


class Sample(NamedTuple):
    """A training sample. Spans are code point offsets into `text`, with exclusive ends.

    After a history rewrite, the text begins with `context_turns` turns already covered by an
    earlier sample, and diverges from it at `rewritten_at`. The remaining turns have `turn_spans`.
    """

    text: str
    context_turns: int
    rewritten_at: int | None
    turn_spans: list[Span]
    loss_spans: list[Span]


@dataclass(frozen=True)
class Formatter:
    """Applies a chat template and builds a loss mask over the message texts of `learnt_roles`.

    With `learn_endings`, the mask extends to the end of those turns, so the model learns to stop.
    """

    template: Template
    learnt_roles: Collection[str] = ("assistant",)
    learn_endings: bool = False

    def samples(self, messages: Sequence[Message]) -> Iterator[Sample]:
        """Yield one sample for the messages, plus one for each history rewrite."""
        sample, text_end = Sample("", 0, None, [], []), 0
        for index, message in enumerate(messages):
            rendered = self.template(messages[: index + 1])
            start = _common_prefix_length(sample.text, rendered)
            # Only the end-of-conversation suffix may move; any other change is a history rewrite.
            if start < text_end or not rendered.endswith(sample.text[start:]):
                yield sample
                sample = Sample(rendered, index, start, [], [])
            for spans in filter(None, (sample.turn_spans, sample.loss_spans)):
                spans[-1] = (spans[-1][0], min(spans[-1][1], start))

            text_start, text_end = self._text_span(
                messages[:index], message.role, rendered
            )
            if sample.rewritten_at is not None and not sample.turn_spans:
                start = text_start  # No earlier output shows where the rewritten history ends.
            sample.turn_spans.append((min(start, text_start), len(rendered)))
            if message.role in self.learnt_roles:
                sample.loss_spans.append(
                    (text_start, len(rendered) if self.learn_endings else text_end)
                )
            sample = sample._replace(text=rendered)
        if messages:
            yield sample

    def _text_span(self, history: Sequence[Message], role: str, rendered: str) -> Span:
        """Return the span of the last turn's text in `rendered`; empty if the template omits it."""
        probe_a, probe_b = (
            self.template([*history, Message(role, probe)]) for probe in "ab"
        )
        if probe_a == probe_b:
            return len(rendered), len(rendered)
        start = min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, rendered),
        )
        probe_a, probe_b, reversed_tail = (
            text[start:][::-1] for text in (probe_a, probe_b, rendered)
        )
        return start, len(rendered) - min(
            _common_prefix_length(probe_a, probe_b),
            _common_prefix_length(probe_a, reversed_tail),
        )


def format_conversations(
    turns_df: DataFrame,
    formatter: Formatter,
    part_turns: int = 128,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Build samples from rows with `conv_id`, `turn`, `role` and `text`, ignoring other columns.

    Each sample has `conv_id`, `part`, the `Sample` fields, and a `whole` flag that is true if it
    covers the entire conversation. A conversation longer than about `part_turns` turns or
    `part_chars` characters is split into parts, numbered in turn order and rendered independently.
    This drops no data and keeps time and memory linear in the conversation length. A single turn is
    never split and must fit in a task's memory.

    Rows are ordered by turn (nulls last), then by role and text; duplicate rows are kept. A null
    role or text is treated as empty, rows with a null id form one conversation, and empty input
    produces no samples.
    """
    if min(part_turns, part_chars) < 1:
        raise ValueError("a part needs room for at least one turn")

    def render(parts: pa.Array) -> pa.Array:
        message_lists = (
            [Message(row["role"], row["text"]) for row in rows]
            for rows in parts.to_pylist()
        )
        return pa.array(
            [list(formatter.samples(messages)) for messages in message_lists],
            pa.list_(_SAMPLE_TYPE),
        )

    use_small_batches()
    render_udf = arrow_udf(
        render, from_arrow_type(pa.list_(_SAMPLE_TYPE))
    ).asNondeterministic()
    return (
        _split_conversations(turns_df, part_turns, part_chars)
        .groupBy(col("conversation.conv_id").alias("conv_id"), "part")
        .agg(sort_array(collect_list("row")).alias("rows"))
        .select("conv_id", "part", render_udf("rows").alias("samples"))
        .select("conv_id", "part", inline("samples"), size("samples").alias("siblings"))
        .withColumn("whole", isnull("part") & (col("siblings") == 1))
        .fillna({"part": 0})
        .drop("siblings")
    )


def parse_samples(samples_df: DataFrame, template: ControlTokenTemplate) -> DataFrame:
    """Parse each sample's text and add the `turns` and `learnt` columns.

    `turns` holds the turns after the context. `learnt` is all text in the loss spans, unescaped and
    concatenated without a separator.
    """

    def parse(
        texts: pa.Array, context_counts: pa.Array, loss_masks: pa.Array
    ) -> pa.Array:
        parsed = [
            (
                template.parse(text)[context_turns:],
                "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in loss_spans
                ),
            )
            for text, context_turns, loss_spans in zip(
                *(array.to_pylist() for array in (texts, context_counts, loss_masks))
            )
        ]
        return pa.array(parsed, _PARSED_SAMPLE_TYPE)

    use_small_batches()
    parse_udf = arrow_udf(
        parse, from_arrow_type(_PARSED_SAMPLE_TYPE)
    ).asNondeterministic()
    parsed_df = samples_df.withColumn(
        "reading", parse_udf("text", "context_turns", "loss_spans")
    )
    return parsed_df.select(*samples_df.columns, "reading.*")


def compute_digests(samples_df: DataFrame, template: ControlTokenTemplate) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of `parse_samples` output, for auditing.

    `turns_sha256` covers each turn's role and text, each followed by a newline. Partial digests
    cannot be merged, so a conversation with several samples is streamed through the hash in order.
    """
    turn_lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    stats_df = parse_samples(samples_df, template).select(
        *("conv_id", "part", "context_turns", "whole"),
        size("turns").cast("long").alias("n_turns"),
        array_join(turn_lines, "").alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        col("learnt").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        isnotnull("rewritten_at").cast("long").alias("n_rewrites"),
    )
    is_whole = col("whole")
    hash_exprs = {
        name: when(is_whole, sha2(name, 256)).otherwise(col(name))
        for name in _HASH_COLUMNS
    }
    stats_df = stored(stats_df.withColumns(hash_exprs))
    multi_sample_df = (
        stats_df.where(~is_whole)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "context_turns")
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGESTS_SCHEMA))
    )
    return (
        stats_df.where(is_whole)
        .select(*_DIGESTS_SCHEMA.names)
        .unionByName(multi_sample_df)
    )


def _split_conversations(
    turns_df: DataFrame, part_turns: int, part_chars: int
) -> DataFrame:
    """Return each turn as a sortable `row` with its `conversation` and `part` (null if unsplit)."""
    role = make_valid_utf8(coalesce("role", lit(""))).alias("role")
    row = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role,
        valid_utf8_text().alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id"))
    rows_df = turns_df.select(conversation_key.alias("conversation"), row.alias("row"))

    # Each turn's weight is at least max_weight / part_turns, so one sum bounds turns and characters.
    max_weight = part_turns * part_chars
    weight = greatest(length("row.text").cast("long") * part_turns, lit(part_chars))
    weights_df = rows_df.groupBy("conversation").agg(F.sum(weight).alias("weight"))
    long_keys_df = stored(
        weights_df.where(col("weight") > max_weight).select("conversation")
    )
    short_df, long_df = (
        skew_aware_join(rows_df, long_keys_df, ["conversation"], how)
        for how in ("anti", "semi")
    )
    part_index = call_function("div", col("running_total") - weight, lit(max_weight))
    parts_df = running_total(long_df, weight, ["row"], ["conversation"]).withColumn(
        "part", part_index
    )
    return parts_df.select(*rows_df.columns, "part").unionByName(
        short_df, allowMissingColumns=True
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, samples in groupby(rows, itemgetter("conv_id")):
        sums, hashers = dict.fromkeys(_SUM_COLUMNS, 0), {
            name: hashlib.sha256() for name in _HASH_COLUMNS
        }
        for sample in samples:
            for name in _SUM_COLUMNS:
                sums[name] += sample[name]
            for name in _HASH_COLUMNS:
                hashers[name].update(sample[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **sums, **digests}], _DIGESTS_SCHEMA
        )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix of two strings."""
    if right.startswith(left):
        return len(left)
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )
