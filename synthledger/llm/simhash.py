"""Find near-duplicate documents using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their balls of half that radius
share a variant. Each distinct fingerprint therefore emits its ball, and a shuffle co-locates equal
variants.

A ball of radius 2 has 2,081 variants, most of which share their leading bits. The shuffle key is
therefore a prefix of the variant, called its *cell*. All of a fingerprint's variants in one cell
are shuffled as a single row and expanded by the receiving task. The prefix grows by one bit each
time the corpus doubles, and oversized cells are split on a longer prefix until each fits in memory,
regardless of corpus size or skew. Small cells are processed in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, pairwise, repeat
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    min_by,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from synthledger.llm.batches import apply_text_udf, text_bytes
from synthledger.llm.components import LINKS_SCHEMA, components, contract_to_stars
from synthledger.llm.corpus import document_key, select_documents_by_key, stored
from synthledger.operators.joins import skew_aware_join

FINGERPRINT_BITS = 64
HASH_SEED = 42
MIN_PREFIX_BITS = 8
MAX_PREFIX_STEP = 8
MAX_CELL_VARIANTS = 3_000_000
# Target cell occupancy for uniformly distributed fingerprints. Leaves headroom for random variation.
CELL_LOAD_FACTOR = 0.75
# Below this many variants, per-call overhead dominates the cost of array operations.
MIN_BUNDLE_VARIANTS = 200_000

_FILTER_BITS = 22
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, its 64-bit `fingerprint` and `component_id` for each input row.

    Fingerprints that differ in at most `radius` bits are connected, and `component_id` is the
    lowest id in the connected component. Null texts and texts without words get fingerprint 0,
    which is matched like any other. Duplicate rows are preserved. `component_id` is null only if
    every id in the component is null. Other columns are ignored, and empty input gives empty
    output. Each text is hashed whole and must fit in a task's memory.
    """
    fingerprints, clusters = _classes(docs, shingle_words, radius)
    return skew_aware_join(
        fingerprints, clusters.drop("doc"), ["fingerprint"], "inner"
    ).select("doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one lowest-id row per `find_near_duplicates` component, with all columns."""
    _, clusters = _classes(docs, shingle_words, radius)
    representatives = clusters.filter(col("doc") == col("first"))
    return select_documents_by_key(docs, document_key(), representatives)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z is lower-cased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_cell_variants: int = MAX_CELL_VARIANTS
) -> DataFrame:
    """Return (node, root) edges that connect distinct `fingerprint` values within `radius`.

    Colliding fingerprints are connected as a star, never pairwise. The connected components are
    the same as if every pair within `radius` had an edge.
    """
    if radius < 0:
        raise ValueError("the radius must not be negative")
    ball_radius = (radius + 1) // 2
    ball_masks = np.array(
        _build_flip_masks(range(FINGERPRINT_BITS), ball_radius), np.int64
    ).view(np.uint64)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cell_batch in _iter_cell_batches(batches, ball_radius):
            collisions = _filter_colliding_variants(
                *_generate_variants(cell_batch, ball_masks, ball_radius)
            )
            yield from _build_verified_edges(*collisions, radius).to_batches()

    cells = _assign_cells(fingerprints, ball_radius, max_cell_variants).repartition(
        "free_bits", "cell"
    )
    return cells.sortWithinPartitions("free_bits", "cell").mapInArrow(
        find_partition_edges, LINKS_SCHEMA
    )


def iter_prefix_lengths(num_variants: int, max_cell_variants: int) -> Iterator[int]:
    """Yield increasing prefix lengths, from the shortest that fits uniformly distributed variants.

    The step starts small because a slightly oversized cell needs only a few more bits.
    """
    num_cells = ceil(num_variants / (CELL_LOAD_FACTOR * max_cell_variants))
    length = max(MIN_PREFIX_BITS, (num_cells - 1).bit_length())
    step = 2
    while length < FINGERPRINT_BITS:
        yield length
        length = length + step
        step = min(2 * step, MAX_PREFIX_STEP)
    yield FINGERPRINT_BITS


def _classes(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and the cluster assignment of each distinct fingerprint.

    In the latter, `doc` is the fingerprint's lowest document key and `first` is its component's.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_col = apply_text_udf(
        partial(_compute_fingerprints, shingle_words), text_bytes(), "long"
    )
    fingerprints = stored(
        docs.select(document_key().alias("doc"), fingerprint_col.alias("fingerprint"))
    )
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(_min_doc_by_id().alias("doc"))
    )
    roots = components(find_hamming_edges(distinct_fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = stored(
        distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(_min_doc_by_id().alias("first"))
    return fingerprints, stored(
        skew_aware_join(with_roots, representatives, ["root"], "inner").drop("root")
    )


def _min_doc_by_id() -> Column:
    return min_by("doc", struct(isnull("doc.doc_id"), "doc"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _build_flip_masks(bits: range, max_flips: int) -> list[int]:
    """Return every signed 64-bit mask with at most `max_flips` of the given bits set."""
    bit_values = [
        -(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    ]
    return [
        sum(subset)
        for count in range(max_flips + 1)
        for subset in combinations(bit_values, count)
    ]


def _compute_hamming_ball_sizes(ball_radius: int) -> np.ndarray:
    """Return the number of variants a row expands to, indexed by free bits and remaining flips."""
    return np.cumsum(
        [
            [comb(free_bits, n) for n in range(ball_radius + 1)]
            for free_bits in range(FINGERPRINT_BITS + 1)
        ],
        axis=1,
    )


def _assign_cells(
    fingerprints: DataFrame, ball_radius: int, max_cell_variants: int
) -> DataFrame:
    """Return one row per fingerprint and `cell` that its Hamming ball intersects.

    A cell contains the variants that are equal except for their lowest `free_bits` bits.
    """
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("flipped"))
    remaining_flips = ball_radius - bit_count("flipped")
    assigned_dfs = []
    ball_sizes = _compute_hamming_ball_sizes(ball_radius)
    prefix_lengths = iter_prefix_lengths(
        fingerprints.count() * int(ball_sizes[FINGERPRINT_BITS, ball_radius]),
        max_cell_variants,
    )
    for prev_free_bits, free_bits in pairwise(
        FINGERPRINT_BITS - length for length in (0, *prefix_lengths)
    ):
        masks_by_flips = [
            _build_flip_masks(range(free_bits, prev_free_bits), max_flips)
            for max_flips in range(ball_radius + 1)
        ]
        mask_lookup = array(
            *(lit(np.array(masks, np.int64)) for masks in masks_by_flips)
        )
        variant = col("fingerprint").bitwiseXOR(col("flipped"))
        expanded = (
            pending.withColumn("mask", explode(get(mask_lookup, remaining_flips)))
            .select(
                "fingerprint", col("flipped").bitwiseOR(col("mask")).alias("flipped")
            )
            .withColumns(
                {
                    "free_bits": lit(free_bits),
                    "cell": shiftrightunsigned(variant, free_bits),
                }
            )
        )
        variant_count = F.sum(get(lit(ball_sizes[free_bits]), remaining_flips))
        cell_sizes = expanded.groupBy("cell").agg(variant_count.alias("load"))
        oversized_cells = stored(
            cell_sizes.filter(col("load") > max_cell_variants).select("cell")
        )
        # A cell with no free bits is a single variant, so it holds at most one ball of fingerprints.
        if not free_bits or oversized_cells.isEmpty():
            assigned_dfs.append(expanded)
            break
        assigned_dfs.append(
            skew_aware_join(expanded, oversized_cells, ["cell"], "anti")
        )
        pending = skew_aware_join(expanded, oversized_cells, ["cell"], "semi")
        pending = stored(pending.select("fingerprint", "flipped"))
    return reduce(DataFrame.unionByName, assigned_dfs).drop("flipped")


def _iter_cell_batches(
    batches: Iterator[pa.RecordBatch], ball_radius: int
) -> Iterator[pa.Table]:
    """Regroup rows sorted by cell into tables of complete cells with the same `free_bits`."""
    buffer = []
    buffered_variants = 0
    prev_key = None
    ball_sizes = _compute_hamming_ball_sizes(ball_radius)
    for batch in batches:
        free_bits = batch["free_bits"].to_numpy()
        cells = batch["cell"].to_numpy()
        starts = np.flatnonzero(
            np.append(True, (np.diff(free_bits) != 0) | (np.diff(cells) != 0))
        )
        cell_sizes = np.add.reduceat(
            ball_sizes[free_bits, _count_remaining_flips(batch, ball_radius)], starts
        )
        for (start, end), cell_size in zip(pairwise([*starts, len(batch)]), cell_sizes):
            key = free_bits[start], cells[start]
            if (
                buffer
                and key != prev_key
                and (buffered_variants >= MIN_BUNDLE_VARIANTS or key[0] != prev_key[0])
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_variants = [], 0
            buffer.append(batch[start:end])
            buffered_variants = buffered_variants + cell_size
            prev_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_remaining_flips(
    rows: pa.Table | pa.RecordBatch, ball_radius: int
) -> np.ndarray:
    """Count the bit flips each fingerprint has left after matching its cell's prefix."""
    fingerprints, free_bits, cells = (
        rows[name].to_numpy().astype(np.uint64)
        for name in ("fingerprint", "free_bits", "cell")
    )
    return ball_radius - np.bitwise_count(fingerprints >> free_bits ^ cells)


def _generate_variants(
    cell_batch: pa.Table, ball_masks: np.ndarray, ball_radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all variants in a batch of cells, and the source fingerprint of each."""
    free_bits = cell_batch["free_bits"][0].as_py()
    suffix_mask = np.uint64((1 << free_bits) - 1)
    fingerprints = cell_batch["fingerprint"].to_numpy().view(np.uint64)
    centres = (
        cell_batch["cell"].to_numpy().view(np.uint64) << np.uint64(free_bits)
        | fingerprints & suffix_mask
    )
    remaining_flips = _count_remaining_flips(cell_batch, ball_radius)
    variants, sources = [], []
    for max_flips in range(ball_radius + 1):
        masks = ball_masks[
            (ball_masks <= suffix_mask) & (np.bitwise_count(ball_masks) <= max_flips)
        ]
        variants.append((centres[remaining_flips == max_flips, None] ^ masks).ravel())
        sources.append(
            np.repeat(fingerprints[remaining_flips == max_flips], len(masks))
        )
    return np.concatenate(variants), np.concatenate(sources)


def _filter_colliding_variants(
    variants: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep variants that occur more than once, plus a few false positives from the hash filter."""

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (
            values * _GOLDEN_RATIO >> np.uint64(FINGERPRINT_BITS - _FILTER_BITS)
        ).view(np.int64)

    sorted_variants = np.sort(variants)
    has_duplicate = np.zeros(1 << _FILTER_BITS, bool)
    has_duplicate[
        hash_to_slots(sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]])
    ] = True
    is_candidate = has_duplicate[hash_to_slots(variants)]
    return variants[is_candidate], sources[is_candidate]


def _build_verified_edges(
    variants: np.ndarray, sources: np.ndarray, radius: int
) -> pa.Table:
    """Pair each variant's sources with its nearest source, then verify and deduplicate the edges.

    This preserves connectivity: for two fingerprints within `radius`, the source nearest to their
    midpoint is within `radius` of both.
    """
    order = np.lexsort((np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    is_edge = (sources != nearest) & (np.bitwise_count(sources ^ nearest) <= radius)
    return contract_to_stars(
        sources[is_edge].view(np.int64), nearest[is_edge].view(np.int64)
    )
