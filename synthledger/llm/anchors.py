"""Sample corpus suffixes with minimizers so that duplicate passages land in the same partition.

The *anchor* (minimizer) of a window of `length` bytes is its 32-byte substring with the lowest
hash. Identical windows select the same anchor at the same offset, wherever they occur. The windows
of a text that select the same position form a *segment*, and every window belongs to exactly one
segment. All duplicates can therefore be found by comparing only segments with equal anchors,
aligned at the anchor.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from synthledger.llm.batches import apply_text_udf, text_bytes
from synthledger.llm.corpus import document_key, stored
from synthledger.operators.frames import union_all
from synthledger.operators.joins import skew_aware_join

ANCHOR_BYTES = 32
MAX_CONTEXTS = 500
ROWS_PER_BATCH = 20_000

# Long texts are hashed in chunks so that a position within a chunk fits in a hash's low bits.
_CHUNK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 20) - 1)
# Odd multipliers for mixing 64-bit words.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_SEGMENT_FIELDS = pa.schema(
    {
        "key": pa.int64(),
        "context": pa.binary(),
        "lead": pa.int32(),
        "starts": pa.list_(pa.int32()),
    }
)


class Context(NamedTuple):
    """A distinct segment with its occurrence count and the location of its first occurrence."""

    key: int
    text: bytes
    lead: int
    digest: int
    copies: int
    doc_id: int | None
    version: int
    start: int


def find_shared_segments(docs_df: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus.

    Each row has the document key (`doc`), the anchor hash (`key`), the segment bytes (`context`),
    the anchor's offset in them (`lead`), and the segment's sorted `starts` in that document.
    """
    if not ANCHOR_BYTES <= length <= _CHUNK_SIZE:
        raise ValueError(
            f"repeats must be from {ANCHOR_BYTES} to {_CHUNK_SIZE} bytes long"
        )
    texts = docs_df.select(document_key().alias("doc"), text_bytes().alias("text"))
    # Duplicate texts share the `owner` join key, so their segments are co-located and merged early.
    texts = texts.withColumn("owner", col("doc.version"))
    segments_df = skew_aware_join(
        texts, _find_shared_anchors(texts, length), ["owner"], "inner"
    ).mapInArrow(
        partial(_extract_segment_batches, length),
        f"doc {texts.schema['doc'].dataType.simpleString()},"
        " key long, context binary, lead int, starts array<int>",
    )
    return stored(segments_df)


def origin() -> Column:
    """Return a compact identifier for a segment's context: its key and a digest."""
    return struct("key", xxhash64("context", "lead").alias("digest")).alias("origin")


def split_skewed_contexts(
    segments_df: DataFrame, length: int, max_contexts: int
) -> DataFrame:
    """Split the segments' contexts so that no `key` has more than `max_contexts` distinct ones.

    Contexts with a common window still share a key. Each row represents `copies` occurrences of the
    context `origin` with `skipped` leading bytes removed; `first` is the earliest occurrence.
    """
    contexts_df = segments_df.select(
        origin(),
        lit(0).alias("skipped"),
        *("key", "context", "lead"),
        size("starts").cast("long").alias("copies"),
        struct("doc.doc_id", "doc.version", col("starts")[0].alias("start")).alias(
            "first"
        ),
    )
    unskewed_dfs = []
    for band_width in (math.isqrt(length - ANCHOR_BYTES) + 1, 1):
        skewed_keys_df = _find_skewed_keys(contexts_df, max_contexts)
        if skewed_keys_df.isEmpty():
            break
        unskewed_dfs.append(
            skew_aware_join(contexts_df, skewed_keys_df, ["key"], "anti")
        )
        deduplicated_df = _deduplicate_contexts(
            skew_aware_join(contexts_df, skewed_keys_df, ["key"], "semi"),
            "origin",
            "skipped",
        )
        contexts_df = stored(_split_into_bands(deduplicated_df, length, band_width))
    return union_all([*unskewed_dfs, contexts_df])


def scan_contexts(
    contexts_df: DataFrame,
    process_group: Callable[[list[Context]], Iterator[tuple]],
    output_schema: str,
) -> DataFrame:
    """Return the rows `process_group` yields for each key's distinct contexts, earliest first."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts = (
            Context(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        groups = groupby(contexts, attrgetter("key"))
        rows = (row for _, group in groups for row in process_group(list(group)))
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), arrow_schema)

    return stored(
        _deduplicate_contexts(contexts_df)
        .repartition("key")
        .sortWithinPartitions("key", "first")
        .select(
            "key",
            "context",
            "lead",
            origin()["digest"].alias("digest"),
            "copies",
            "first.*",
        )
        .mapInArrow(scan_partition, output_schema)
    )


def choose_anchors(text: bytes, length: int) -> Iterator[np.ndarray]:
    """Yield arrays with one row per segment: anchor hash, anchor position, start and end."""
    for chunk_start in range(0, len(text) - length + 1, _CHUNK_SIZE):
        hashes = _anchor_hashes(
            text[chunk_start : chunk_start + _CHUNK_SIZE + length - 1]
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_minimum(sort_keys, length - ANCHOR_BYTES + 1)
        change_points = np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1
        boundaries = np.concatenate([[0], change_points, [len(minimizers)]])
        positions = (minimizers[boundaries[:-1]] & _POSITION_MASK).view(np.int64)
        starts = boundaries[:-1] + chunk_start
        ends = boundaries[1:] + (chunk_start + length - 1)
        yield np.array(
            [hashes[positions].view(np.int64), positions + chunk_start, starts, ends]
        ).T


def _anchor_hashes(text: bytes) -> np.ndarray:
    """Hash the 32 bytes at each position by combining 8-byte and then 16-byte hashes."""
    hashes_8 = (
        np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * _HASH_MULTIPLIERS[0]
    )
    hashes_8 ^= hashes_8 >> np.uint64(29)
    hashes_16 = hashes_8[:-8] * _HASH_MULTIPLIERS[1] + hashes_8[8:]
    return hashes_16[:-16] * _HASH_MULTIPLIERS[2] + hashes_16[16:]


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _find_shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Return the hashes of each `owner`'s repeated `anchors`. Only hashes are shuffled."""
    anchor_lists = apply_text_udf(
        partial(_compute_anchor_lists, length), col("text"), "array<long>"
    )
    occurrences_df = stored(texts.select("owner", anchor_lists.alias("anchors")))
    occurrences_df = occurrences_df.select("owner", explode("anchors").alias("anchor"))
    repeated_df = stored(
        occurrences_df.groupBy("anchor")
        .count()
        .where(col("count") > 1)
        .select("anchor")
    )
    shared_df = skew_aware_join(occurrences_df, repeated_df, ["anchor"], "semi")
    return stored(
        shared_df.groupBy("owner").agg(collect_set("anchor").alias("anchors"))
    )


def _compute_anchor_lists(length: int, texts: pa.Array) -> pa.Array:
    """Return the anchor hashes of each text, keeping at most two occurrences of each hash."""
    anchor_lists = []
    for text in texts.to_pylist():
        chunk_hashes = [segments[:, 0] for segments in choose_anchors(text, length)]
        anchors = (
            np.sort(np.concatenate(chunk_hashes))
            if chunk_hashes
            else np.empty(0, np.int64)
        )
        anchor_lists.append(
            np.concatenate([anchors[:2], anchors[2:][anchors[2:] != anchors[:-2]]])
        )
    return pa.array(anchor_lists, pa.list_(pa.int64()))


def _extract_segment_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            (doc_index, *segment, starts)
            for doc_index, (text, anchors) in enumerate(
                zip(batch["text"], batch["anchors"])
            )
            for segment, starts in _extract_segments(
                text.as_py(), anchors.values, length
            ).items()
        )
        while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
            doc_indices, *columns = zip(*batch_rows)
            segments = pa.record_batch(columns, _SEGMENT_FIELDS)
            yield segments.add_column(
                0, "doc", batch["doc"].take(pa.array(doc_indices))
            )


def _extract_segments(
    text: bytes, anchors: pa.Array, length: int
) -> dict[tuple, list[int]]:
    """Map each (anchor, context, lead) in `text` to its start offsets, for the given anchors."""
    anchor_set = set(anchors.to_numpy().tolist())
    starts_by_segment = defaultdict(list)
    for segments in choose_anchors(text, length):
        for anchor, position, start, end in segments.tolist():
            if anchor in anchor_set:
                starts_by_segment[anchor, text[start:end], position - start].append(
                    start
                )
    return starts_by_segment


def _find_skewed_keys(contexts_df: DataFrame, max_contexts: int) -> DataFrame:
    distinct_count = count_distinct(xxhash64("context", "lead")).alias("load")
    counts_df = contexts_df.groupBy("key").agg(distinct_count)
    return stored(counts_df.where(col("load") > max_contexts).select("key"))


def _deduplicate_contexts(contexts_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge identical contexts into one row per combination of the `extra_keys` columns."""
    grouped = contexts_df.groupBy(*extra_keys, "key", "context", "lead")
    return grouped.agg(F.sum("copies").alias("copies"), F.min("first").alias("first"))


def _split_into_bands(
    contexts_df: DataFrame, length: int, band_width: int
) -> DataFrame:
    """Split contexts into bands of `band_width` windows, by the anchor's offset in each window.

    The windows of a band share all but `band_width - 1` bytes. The shared bytes become its key, so
    a hot anchor is partitioned by its surrounding text. At width 1, a key is a single window.
    """
    lead = col("lead")
    context = col("context")
    band = col("band")
    min_lead = lead - (F.length(context) - length)
    bands = sequence(min_lead - min_lead % band_width, lead, lit(band_width))
    band_min = greatest(band, min_lead)
    band_max = least(band + (band_width - 1), lead)
    shared_bytes = substring(context, lead - band + 1, length - band_width + 1)
    return contexts_df.withColumn("band", explode(bands)).select(
        "origin",
        (col("skipped") + lead - band_max).alias("skipped"),
        xxhash64(band, shared_bytes).alias("key"),
        substring(context, lead - band_max + 1, band_max - band_min + length).alias(
            "context"
        ),
        band_max.alias("lead"),
        "copies",
        col("first")
        .withField("start", col("first.start") + lead - band_max)
        .alias("first"),
    )
