"""Approximate Euclidean nearest neighbour search using multi-probe p-stable LSH.

Each hash table quantizes a vector's Gaussian projections into slots. A query probes its own buckets
first, then the adjacent buckets across the nearest slot boundaries (Lv et al., "Multi-Probe LSH",
2007). Candidates from all tables are merged and ranked by exact distance.

Each vector is hashed once and shuffled once per table, and a query is sent only to the cells that
contain its buckets, so both shuffles scale linearly with the row count. A high probe count keeps
the number of tables low. Skewed buckets are salted across cells, so bucket size needs no cap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, groupby, pairwise, product, repeat
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from synthledger.llm.batches import use_small_batches
from synthledger.llm.corpus import sample_by_hash, stored
from synthledger.operators.frames import union_with_labels
from synthledger.operators.joins import skew_aware_join
from synthledger.session import get_total_cores, get_shuffle_partitions

BLOCK_BYTES = 32 << 20
MAX_PERTURBED = 3
TUNING_STEPS = 10

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MAX_SLOT = 2.0**62


@dataclass(frozen=True)
class LshParams:
    """LSH parameters, indexed by table and projection, and the number of probes per query.

    A bucket key is the dot product of its slots and the random `multipliers`, so crossing a slot
    boundary adds a constant. Each row of `crossings` flags the lower, then upper boundaries that a
    probe crosses, and `key_steps` holds the resulting key offset for each table.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    crossings: np.ndarray
    key_steps: np.ndarray
    probes: int
    width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimension: int,
        tables: int,
        num_projections: int,
        num_probes: int,
        seed: int,
    ) -> LshParams:
        """Generate random hash tables with a slot width of 1."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, num_projections, dimension))
        shifts = rng.random((tables, num_projections))
        multipliers = rng.integers(-(2**63), 2**63, (tables, num_projections))
        perturbations = _perturbations(num_projections)
        crossings = np.hstack([perturbations < 0, perturbations > 0]).astype(np.float32)
        return cls(
            directions,
            shifts,
            multipliers,
            crossings,
            multipliers @ perturbations.T,
            num_probes,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector (row) in each hash table (column)."""
        chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
        return np.concatenate(
            [self._keys_at(self._positions(chunk)) for chunk in chunks]
        )

    def probe_keys(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe across all tables, most likely to hold a neighbour first.

        The likelihood decreases with the query's summed squared distance to the crossed boundaries.
        """
        positions = self._positions(query[None])[0]
        slot_offsets = positions - np.floor(positions)
        costs = (
            np.hstack([slot_offsets, 1 - slot_offsets]).astype(np.float32) ** 2
            @ self.crossings.T
        ).ravel()
        best_probes = np.argpartition(costs, min(self.probes, len(costs)) - 1)[
            : self.probes
        ]
        table_idx, step_idx = np.divmod(
            best_probes[np.argsort(costs[best_probes])], len(self.crossings)
        )
        return self._keys_at(positions)[table_idx] + self.key_steps[table_idx, step_idx]

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = (
            np.tensordot(vectors, self.directions, (1, 2)) / self.width + self.shifts
        )
        return np.clip(projected, -_MAX_SLOT, _MAX_SLOT)

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        return (slots * self.multipliers).sum(axis=-1) + np.arange(
            len(self.multipliers)
        )


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `embedding` for the rows that are valid for search.

    Drops null ids; vectors that are null, empty, all zero or contain a null or non-finite value; and
    vectors whose dimension differs from the most common one. Rows are deduplicated by id, keeping
    the lexicographically smallest vector. Other columns are ignored.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vectors = stored(
        rows.select(col("vec_id").cast("long"), embedding.cast("array<double>"))
        .where(isnotnull("vec_id") & is_finite & exists(embedding, lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min(embedding).alias("embedding"))
    )
    size_counts = vectors.groupBy(size(embedding).alias("size")).count()
    most_common = size_counts.orderBy(desc("count"), "size").first()
    return (
        vectors.where(size(embedding) == most_common["size"])
        if most_common
        else vectors
    )


def tune(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.98,
    tables: int = 4,
    num_projections: int = 12,
    num_probes: int = 1024,
    sample_size: int = 100,
    seed: int = 0,
) -> LshParams:
    """Return LSH parameters with the smallest slot width that reaches `target_recall`.

    `vectors` must come from `filter_valid_vectors`. Recall is measured on `sample_size` sampled
    rows against their exact `k` nearest neighbours in the full dataset.
    """
    sample = stored(sample_by_hash(vectors, sample_size, xxhash64(lit(seed), "vec_id")))
    ground_truth = (
        exact_search(vectors, sample, k)
        .join(vectors, "vec_id")
        .join(sample.toDF("query_id", "query"), "query_id")
        .toArrow()
        .sort_by("query_id")
    )
    first_row = sample.first()
    lsh_params = LshParams.draw(
        len(first_row.embedding) if first_row else 1,
        tables,
        num_projections,
        num_probes,
        seed,
    )
    if not len(ground_truth):
        return lsh_params
    _, query_starts = np.unique(ground_truth["query_id"].to_numpy(), return_index=True)
    queries = _to_matrix(ground_truth["query"])[query_starts]
    neighbours = _to_matrix(ground_truth["embedding"])

    def estimate_recall(width: float) -> float:
        trial_params = replace(lsh_params, width=width)
        neighbour_keys = np.split(trial_params.keys(neighbours), query_starts[1:])
        is_probed = [
            np.isin(keys, trial_params.probe_keys(query))
            for query, keys in zip(queries, neighbour_keys)
        ]
        return np.concatenate(is_probed).any(axis=1).mean()

    high = 32 * (pc.max(ground_truth["score"]).as_py() or 1.0)
    low = high / 4096
    for _ in range(TUNING_STEPS):
        mid = math.sqrt(low * high)
        low, high = (low, mid) if estimate_recall(mid) >= target_recall else (mid, high)
    return replace(lsh_params, width=high)


def search(
    vectors: DataFrame, queries: DataFrame, lsh_params: LshParams, k: int = 10
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must come from `filter_valid_vectors`. The score is the exact distance, ties are
    broken by lowest id, and self-matches are excluded. Queries with fewer than `k` candidates fall
    back to `exact_search`. The result is empty if either input is empty.
    """
    lsh_hits = stored(
        _rank_hits(
            _search_buckets(assign_bucket_cells(vectors, queries, lsh_params, k), k), k
        )
    )
    complete_ids = lsh_hits.where(col("rank") == k).select("query_id")
    fallback_queries = stored(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "anti")
    )
    if fallback_queries.isEmpty():
        return lsh_hits
    return lsh_hits.join(complete_ids, "query_id", "semi").union(
        exact_search(vectors, fallback_queries, k)
    )


def exact_search(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Run a brute-force version of `search`, comparing every query block with every vector shard."""
    num_shards = max(_count_blocks(vectors), get_total_cores(vectors.sparkSession))
    num_blocks = _count_blocks(queries)

    def hash_partition(num_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")

    def replicate(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def search_shard(rows: pa.Table, query_block: pa.Table) -> pa.Table:
        return _find_nearest(
            rows.sort_by("vec_id"), query_block, repeat(np.arange(len(rows))), k
        )

    def group_by_shard_and_block(rows: DataFrame, shard: Column, block: Column):
        keyed_df = rows.select(
            "vec_id", "embedding", shard.alias("shard"), block.alias("block")
        )
        # Set the partition count explicitly, or Spark would coalesce these small but expensive groups.
        return keyed_df.repartition(
            2 * num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    cogrouped = group_by_shard_and_block(
        vectors, hash_partition(num_shards), replicate(num_blocks)
    ).cogroup(
        group_by_shard_and_block(
            queries, replicate(num_shards), hash_partition(num_blocks)
        )
    )
    return _rank_hits(
        cogrouped.applyInArrow(search_shard, from_arrow_schema(_HITS_SCHEMA)), k
    )


def assign_bucket_cells(
    vectors: DataFrame, queries: DataFrame, lsh_params: LshParams, k: int
) -> DataFrame:
    """Build the search's shuffle input: vectors and queries, each with a `cell` and its bucket `keys`.

    Among duplicate vectors, only the k + 1 lowest ids can appear in a result, so only those are indexed.
    """

    def hash_embeddings(key_fn: Callable[[np.ndarray], Iterable[np.ndarray]]) -> Column:
        def compute_keys(embeddings: pa.Array) -> pa.Array:
            return pa.array(list(key_fn(_to_matrix(embeddings))), pa.list_(pa.int64()))

        return arrow_udf(compute_keys, "array<long>").asNondeterministic()("embedding")

    use_small_batches()
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    indexable_df = vectors.withColumn("copy", duplicate_rank).where(
        col("copy") <= k + 1
    )
    index_df = stored(
        indexable_df.select(
            "vec_id", "embedding", hash_embeddings(lsh_params.keys).alias("keys")
        )
    )
    entries = index_df.withColumn("key", explode("keys"))
    num_tables = len(lsh_params.multipliers)

    num_cells = max(
        num_tables * _count_blocks(index_df),
        get_shuffle_partitions(vectors.sparkSession),
    )
    num_salts = ceil(
        F.count("*") / (num_tables * index_df.count() // num_cells + 1)
    ).alias("parts")
    buckets = stored(entries.groupBy("key").agg(num_salts))
    cell = pmod(xxhash64("key", "part"), lit(num_cells)).alias("cell")
    vector_cells = (
        skew_aware_join(
            entries, stored(buckets.where(col("parts") > 1)), ["key"], "left"
        )
        .withColumn("part", zeroifnull(pmod(xxhash64("vec_id"), "parts")))
        .select(cell, array("key").alias("keys"), "vec_id", "embedding")
    )
    probe_keys = hash_embeddings(partial(map, lsh_params.probe_keys))
    probes = stored(queries.select("vec_id", explode(probe_keys).alias("key")))
    query_cells = (
        skew_aware_join(probes, buckets, ["key"], "inner")
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .groupBy(cell, "vec_id")
        .agg(collect_set("key").alias("keys"))
    )
    return union_with_labels(
        "asks", {False: vector_cells, True: query_cells.join(queries, "vec_id")}
    )


def compute_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of pairs in `exact_df` also in `approx_df`, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact_df.join(
        approx_df.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


class _BucketIndex:
    """Inverted index from bucket key to a cell's `vectors`, which are deduplicated and sorted by id."""

    def __init__(self, entries: pa.Table) -> None:
        _, first_indices, row_indices = np.unique(
            entries["vec_id"], return_index=True, return_inverse=True
        )
        keys = pc.list_flatten(entries["keys"]).to_numpy()
        order = np.argsort(keys)
        unique_keys, self._starts, self._sizes = np.unique(
            keys[order], return_index=True, return_counts=True
        )
        self._keys = pd.Index(unique_keys)
        self._rows = row_indices[order]
        self.vectors = entries.take(first_indices).combine_chunks()

    def rows_in(self, keys: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in any of the given buckets."""
        buckets = self._keys.get_indexer(keys)
        starts = self._starts[buckets[buckets >= 0]]
        sizes = self._sizes[buckets[buckets >= 0]]
        entry_indices = np.repeat(
            starts - (np.cumsum(sizes) - sizes), sizes
        ) + np.arange(sizes.sum())
        row_mask = np.zeros(len(self.vectors), bool)
        row_mask[self._rows[entry_indices]] = True
        return np.flatnonzero(row_mask)


def _search_buckets(cells: DataFrame, k: int) -> DataFrame:
    """Find each query's `k` nearest rows per cell, indexing one cell at a time and streaming its queries."""

    def split_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["cell"].to_numpy() + batch["asks"].to_numpy(
                zero_copy_only=False
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(group_keys)) + 1), len(batch)]
            ):
                yield group_keys[start], batch[start:end]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group_key, group in groupby(split_by_group(batches), itemgetter(0)):
            if group_key % 2 == 0:
                bucket_index = _BucketIndex(
                    pa.Table.from_batches(rows for _, rows in group)
                )
                continue
            for _, queries in group:
                candidates = (
                    bucket_index.rows_in(keys.values.to_numpy())
                    for keys in queries["keys"]
                )
                yield from _find_nearest(
                    bucket_index.vectors, queries, candidates, k
                ).to_batches()

    partitioned_df = cells.repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    )
    return partitioned_df.sortWithinPartitions("cell", "asks").mapInArrow(
        search_partition, from_arrow_schema(_HITS_SCHEMA)
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    hits = hits.repartition("query_id").dropDuplicates(["query_id", "vec_id"])
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _count_blocks(vectors: DataFrame) -> int:
    """Return the number of BLOCK_BYTES blocks needed to hold the vectors and their bucket keys."""
    num_values = vectors.agg(F.sum(size("embedding") + 64)).first()[0] or 0
    return 8 * num_values // BLOCK_BYTES + 1


def _find_nearest(
    rows: pa.Table,
    queries: pa.Table | pa.RecordBatch,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's `k` nearest `candidates`, which index into `rows` (sorted by id)."""
    if not len(rows) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"])
    query_inputs = zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries["embedding"]), candidates
    )
    hits = []
    for query_id, query, candidate_idx in query_inputs:
        candidate_idx = candidate_idx[ids[candidate_idx] != query_id]
        differences = vectors[candidate_idx]
        differences -= query
        distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        top_k = np.argsort(distances, kind="stable")[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[candidate_idx[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _perturbations(num_projections: int) -> np.ndarray:
    """Return all vectors that shift up to MAX_PERTURBED projections by one slot, zero vector first."""
    perturbations = []
    for count in range(MAX_PERTURBED + 1):
        for indices in combinations(range(num_projections), count):
            for signs in product((-1, 1), repeat=count):
                perturbations.append(np.zeros(num_projections, np.int64))
                perturbations[-1][list(indices)] = signs
    return np.array(perturbations)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
