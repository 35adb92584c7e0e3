"""Exact substring deduplication: remove passages seen earlier, using a distributed suffix array.

`anchors` samples suffixes so that identical passages share a shuffle key. Identical contexts are
merged before the shuffle, and each task scans the suffix array of each of its keys for maximal
repeats. Hashes are only used to group candidates; every match is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from synthledger.llm import anchors
from synthledger.llm.anchors import MAX_CONTEXTS, Context
from synthledger.llm.batches import text_bytes
from synthledger.llm.corpus import document_key, stored, join_lookup
from synthledger.llm.suffix_array import find_maximal_repeats
from synthledger.operators.joins import skew_aware_join

_SPANS_DDL = "array<struct<start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_NULL_GROUP = (None,) * 4


def remove_repeats(
    docs: DataFrame,
    min_length: int = 100,
    max_contexts: int = MAX_CONTEXTS,
    *,
    with_groups: bool = False,
) -> DataFrame:
    """Add `removed`, each row's maximal removed byte spans, and `kept`, its remaining bytes.

    A byte of `text` is removed if it is covered by a string of `min_length` bytes that also starts
    earlier: in a document with a lower `doc_id`, or earlier in the same one. Matches never cross
    documents and are evaluated on the original input. A span can split a multi-byte character, so
    `kept` is binary.

    `with_groups` adds the largest maximal repeat group that occurs in the row: its number of
    `occurrences` across all rows, and the `first_doc_id` that contains it (the lowest, on ties).
    Both are null for a row without repeats. Use `find_repeat_groups` to list every group and
    occurrence instead.

    A null text is treated as empty, and a null id sorts first. Rows with the same id and text count
    as one document and all get its result; different texts with the same id are ordered by hash.
    Existing columns with the output names are replaced, and empty input gives empty output.
    `max_contexts` limits the number of suffixes compared at once and does not affect the result.
    Each text is scanned in full and must fit in a task's memory.
    """
    segments = anchors.find_shared_segments(docs, min_length)
    # Mark every window of every segment as repeated, then subtract those the scan finds to be new.
    # This avoids joining the scan results back to the other copies of each context.
    contexts = anchors.split_skewed_contexts(segments, min_length, max_contexts)
    uncovered = anchors.scan_contexts(
        contexts,
        partial(_find_uncovered_windows, min_length),
        "doc_id long, version long, start int, windows int,"
        " key long, digest long, occurrences long, first_doc_id long",
    )
    doc_key = struct("doc_id", "version").cast(segments.schema["doc"].dataType)
    covered_spans_udf = arrow_udf(
        lambda ranges: _compute_covered_spans(ranges, min_length), _SPANS_DDL
    )
    spans = stored(
        segments.select("doc", "starts", length("context") - (min_length - 1), lit(1))
        .union(
            uncovered.filter("windows > 0").select(
                doc_key, array("start"), "windows", lit(-1)
            )
        )
        .toDF("doc", "starts", "windows", "weight")
        .groupBy("doc")
        .agg(collect_set(struct("starts", "windows", "weight")).alias("marks"))
        .select("doc", covered_spans_udf("marks").alias("removed"))
    )
    if with_groups:
        spans = stored(
            spans.join(
                _get_largest_group_per_doc(segments, contexts, uncovered), "doc", "left"
            )
        )
    return (
        join_lookup(docs, document_key(), spans)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept", arrow_udf(_remove_spans, "binary")(text_bytes(), "removed"))
    )


def drop_repeats(docs: DataFrame, min_length: int = 100) -> DataFrame:
    """Replace `text` with what `remove_repeats` keeps, dropping any incomplete UTF-8 characters.

    Null texts stay null, and other columns are unchanged.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    text = when(isnotnull("text"), arrow_udf(_decode_valid_utf8, "string")("kept"))
    deduplicated = remove_repeats(packed, min_length)
    return deduplicated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_uncovered_windows(
    min_length: int, contexts: list[Context]
) -> Iterator[tuple]:
    """Yield the window ranges in each context's first occurrence that no earlier repeat covers.

    All repeats in a context contain its anchor, so together they cover one contiguous range. If a
    context has repeats, its first row also carries its key, digest and largest repeat group.
    """
    left_extents = [0] * len(contexts)
    right_extents = [0] * len(contexts)
    copies = [ctx.copies for ctx in contexts]
    largest_groups = [(-count, index) for index, count in enumerate(copies)]
    if len(contexts) > 1:
        for repeat in find_maximal_repeats(
            [(ctx.text, ctx.lead) for ctx in contexts], min_length
        ):
            first, *others = sorted(repeat.members)
            group = (-sum(map(copies.__getitem__, repeat.members)), first)
            largest_groups[first] = min(largest_groups[first], group)
            for member in others:
                left_extents[member] = max(left_extents[member], repeat.left)
                right_extents[member] = max(right_extents[member], repeat.right)
                largest_groups[member] = min(largest_groups[member], group)
    for ctx, left, right, (neg_count, first) in zip(
        contexts, left_extents, right_extents, largest_groups
    ):
        num_windows = len(ctx.text) - min_length + 1
        low, high = (
            (ctx.lead - left, ctx.lead + right - min_length + 1)
            if left + right
            else (0, 0)
        )
        group = (ctx.key, ctx.digest, -neg_count, contexts[first].doc_id)
        group_fields = group if neg_count < -1 else _NULL_GROUP
        yield ctx.doc_id, ctx.version, ctx.start + high, num_windows - high, *group_fields
        if low:
            yield ctx.doc_id, ctx.version, ctx.start, low, *_NULL_GROUP


def _get_largest_group_per_doc(
    segments: DataFrame, contexts: DataFrame, scanned: DataFrame
) -> DataFrame:
    """Return the largest repeat group per `doc`, across its segments and any splits of them."""
    group = struct((-col("occurrences")).alias("negated"), "first_doc_id").alias(
        "group"
    )
    context_id = struct("key", "digest").cast(
        contexts.schema["origin"].dataType.simpleString()
    )
    groups = scanned.filter(isnotnull("key")).select(context_id.alias("origin"), group)
    splits = contexts.filter("key != origin.key").select("origin", anchors.origin())
    split_groups = skew_aware_join(
        splits.toDF("whole", "origin"), groups, ["origin"], "inner"
    )
    largest_group = F.min("group").alias("group")
    parent_groups = stored(
        split_groups.groupBy(col("whole").alias("origin")).agg(largest_group)
    )
    doc_origins = segments.select(anchors.origin(), "doc")
    per_doc = skew_aware_join(
        doc_origins, groups.union(parent_groups), ["origin"], "inner"
    ).groupBy("doc")
    occurrences = (-col("group.negated")).alias("occurrences")
    return per_doc.agg(largest_group).select("doc", occurrences, "group.first_doc_id")


def _compute_covered_spans(ranges_by_doc: pa.Array, min_length: int) -> pa.Array:
    """Return each document's maximal byte spans covered by windows with a positive total weight."""
    ranges = ranges_by_doc.flatten()
    copies = ranges.field("starts").value_lengths().to_numpy()
    doc_indices = np.repeat(
        np.arange(len(ranges_by_doc)), ranges_by_doc.value_lengths().to_numpy()
    )
    # Pack the document index into the high 32 bits of each position so one sweep covers the batch.
    starts = (
        np.repeat(doc_indices << 32, copies)
        + ranges.field("starts").flatten().to_numpy()
    )
    ends = starts + np.repeat(ranges.field("windows").to_numpy(), copies)
    runs = _find_positive_intervals(
        starts, ends, np.repeat(ranges.field("weight").to_numpy(), copies)
    )
    bounds = _find_positive_intervals(
        runs[::2], runs[1::2] + (min_length - 1), np.ones(len(runs) // 2)
    )
    offsets = np.searchsorted(bounds[::2] >> 32, np.arange(len(ranges_by_doc) + 1))
    fields = [pa.array(bounds[side::2].astype(np.int32)) for side in (0, 1)]
    spans = pa.StructArray.from_arrays(fields, ["start", "end"])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), spans, _SPANS_ARROW_TYPE
    )


def _find_positive_intervals(
    starts: np.ndarray, ends: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the interleaved starts and ends of the intervals where the total weight is positive."""
    positions, inverse = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    is_positive = np.bincount(inverse, np.concatenate([weights, -weights])).cumsum() > 0
    return positions[np.diff(is_positive, prepend=False)]


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    pairs = zip(texts, removed)
    return pa.array(
        [strip_spans(text.as_py(), spans.as_py()) for text, spans in pairs], pa.binary()
    )


def _decode_valid_utf8(kept: pa.Array) -> pa.Array:
    return pa.array(
        [data.as_py().decode(errors="ignore") for data in kept], pa.string()
    )
