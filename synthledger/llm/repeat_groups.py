"""List the repeated passages of a corpus, each at its full length and with all its occurrences.

The suffix-array scan only finds the fragment of a repeat within the contexts around one anchor.
Overlapping fragments are merged when their occurrences have the same relative offsets, and then
extended for as long as all occurrences still match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from synthledger.llm import anchors
from synthledger.llm.anchors import MAX_CONTEXTS, Context
from synthledger.llm.batches import text_bytes
from synthledger.llm.corpus import document_key, stored
from synthledger.llm.suffix_array import common_prefix, find_maximal_repeats
from synthledger.operators.frames import union_all
from synthledger.operators.joins import skew_aware_join

INITIAL_FLANK_BYTES = 128
FLANK_GROWTH_FACTOR = 16
BATCH_BYTES = 8 << 20

_FLANK_SCHEMA = pa.schema(
    {"group_id": pa.int64(), "before": pa.binary(), "after": pa.binary()}
)


def find_repeat_groups(
    docs: DataFrame, min_length: int = 100, max_contexts: int = MAX_CONTEXTS
) -> DataFrame:
    """Return every occurrence of each maximal repeat as `group_id`, `doc_id`, `start` and `length`.

    A group cannot be extended on either side, because its occurrences differ or a document ends.
    Every repeated string of `min_length` bytes is contained in a group with exactly its
    occurrences. Nulls and duplicate rows are handled as in `repeats.remove_repeats`.
    """
    segments = anchors.find_shared_segments(docs, min_length).distinct()
    contexts = anchors.split_skewed_contexts(segments, min_length, max_contexts)
    memberships = anchors.scan_contexts(
        contexts,
        partial(_find_repeat_memberships, min_length),
        "key long, context binary, lead int, repeat int, skip int, length int",
    )
    distinct_contexts = contexts.drop("copies", "first").distinct()
    repeats = stored(
        skew_aware_join(
            distinct_contexts, memberships, ["key", "context", "lead"], "inner"
        ).selectExpr("origin", "key", "repeat", "skipped + skip AS skip", "length")
    )
    occurrences = segments.select(anchors.origin(), "doc", "starts")
    fragments = stored(
        skew_aware_join(occurrences, repeats, ["origin"], "inner")
        .withColumn("start", explode("starts"))
        .select(
            "key",
            "repeat",
            "doc",
            (col("start") + col("skip")).alias("start"),
            "length",
        )
    )
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("text"))
    extended = _extend_repeat_groups(_merge_overlapping_repeats(fragments), texts)
    # Deduplicate groups extended to the same passage: they share a first occurrence and length.
    first_occurrence = F.min(struct("doc", "start", "length"))
    canonical_ids = extended.groupBy("group_id").agg(
        xxhash64(first_occurrence).alias("name")
    )
    deduplicated = (
        skew_aware_join(extended, canonical_ids, ["group_id"], "inner")
        .drop("group_id")
        .distinct()
    )
    return deduplicated.select(
        col("name").alias("group_id"), "doc.doc_id", "start", "length"
    )


def _find_repeat_memberships(
    min_length: int, contexts: list[Context]
) -> Iterator[tuple]:
    """Yield the offset and length of each repeat within each context that contains it."""
    with_duplicates = contexts + [ctx for ctx in contexts if ctx.copies > 1]
    repeats = find_maximal_repeats(
        [(ctx.text, ctx.lead) for ctx in with_duplicates], min_length
    )
    for repeat_id, (members, left, right) in enumerate(repeats):
        for ctx in (contexts[member] for member in members if member < len(contexts)):
            yield ctx.key, ctx.text, ctx.lead, repeat_id, ctx.lead - left, left + right


def _merge_overlapping_repeats(fragments: DataFrame) -> DataFrame:
    """Merge overlapping repeats with the same relative offsets and return the groups' occurrences."""
    repeat_key = ["key", "repeat"]
    start = col("start")
    first_occurrences = stored(
        fragments.groupBy(*repeat_key).agg(F.min(struct("doc", "start")).alias("first"))
    )
    offset_hash = xxhash64("doc", start - col("first.start"))
    window = Window.partitionBy("doc", "pattern").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged = stored(
        skew_aware_join(fragments, first_occurrences, repeat_key, "inner")
        .groupBy(*repeat_key, "first", "length")
        .agg(bit_xor(offset_hash).alias("pattern"))
        .select(*repeat_key, "pattern", "first.*", "length")
        .withColumn("end", start + col("length"))
        .withColumn("opens", when(start > coalesce(prev_max_end, lit(-1)), start))
        .withColumn("begin", F.max("opens").over(window))
        .groupBy("doc", "pattern", "begin")
        .agg(
            min_by(struct(*repeat_key), "start").alias("head"),
            F.max("end").alias("end"),
        )
        .select("head.*", (col("end") - col("begin")).alias("length"))
    )
    return skew_aware_join(
        fragments.drop("length"), merged, repeat_key, "inner"
    ).select(xxhash64(*repeat_key).alias("group_id"), "doc", "start", "length")


def _extend_repeat_groups(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Extend each group by the flanking bytes all its occurrences share, widening the flanks each pass.

    The common prefix of a set of strings equals that of its minimum and maximum, so a group of any
    size needs only two aggregates per side.
    """
    prefix_length_udf = arrow_udf(_compute_common_prefix_lengths, "int")
    left, right = (
        prefix_length_udf(F.min(side), F.max(side)) for side in ("before", "after")
    )
    pending = stored(occurrences)
    finished = [occurrences.limit(0)]
    reach = INITIAL_FLANK_BYTES
    while not pending.isEmpty():
        spans = collect_list(struct("group_id", "start", "length")).alias("places")
        spans_by_doc = stored(pending.groupBy("doc").agg(spans))
        extensions = stored(
            skew_aware_join(texts, spans_by_doc, ["doc"], "inner")
            .mapInArrow(
                partial(_extract_flanks, reach),
                "group_id long, before binary, after binary",
            )
            .groupBy("group_id")
            .agg(left.alias("left"), right.alias("right"))
        )
        extended = stored(
            skew_aware_join(pending, extensions, ["group_id"], "inner").selectExpr(
                *(
                    "group_id",
                    "doc",
                    "start - left AS start",
                    "length + left + right AS length",
                ),
                f"greatest(left, right) = {reach} AS may_grow",
            )
        )
        finished.append(extended.filter("NOT may_grow").drop("may_grow"))
        pending = extended.filter("may_grow").drop("may_grow")
        reach = reach * FLANK_GROWTH_FACTOR
    return union_all(finished)


def _extract_flanks(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to `reach` bytes before (reversed) and after each occurrence."""
    rows = []
    for document in (
        row.as_py() for batch in batches for row in batch.to_struct_array()
    ):
        text = document["text"]
        for group_id, start, length in map(dict.values, document["places"]):
            before = text[max(start - reach, 0) : start]
            end = start + length
            rows.append((group_id, before[::-1], text[end : end + reach]))
            if 2 * reach * len(rows) >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), _FLANK_SCHEMA)
                rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), _FLANK_SCHEMA)


def _compute_common_prefix_lengths(lowest: pa.Array, highest: pa.Array) -> pa.Array:
    return pa.array(
        map(common_prefix, lowest.to_pylist(), highest.to_pylist()), pa.int32()
    )
