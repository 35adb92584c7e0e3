"""A bucketed index of claimed key hashes, so that checking a batch never shuffles the claims.

The index is updated from committed claims just before use. Duplicate hashes do not affect lookups,
so an update can safely be interrupted at any point. New claims are appended incrementally, at a
cost proportional to their size. The index is rebuilt when claims have been removed or rewritten,
and after MAX_APPENDS appends. A rebuild also compacts its files and adjusts the bucket count to
its size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from synthledger.operators.checks import get_business_key_claims
from synthledger.schemas import CLAIMS, STRING, record
from synthledger.session import new_scratch_dir
from synthledger.sources.buckets import BucketedTable, choose_bucket_count
from synthledger.sources.store import Store, progress_key

MAX_APPENDS = 64

_HASH_SCHEMA = record(key_hash=STRING)
_INDEX_PROGRESS_KEY = progress_key(CLAIMS.name, "index")


def build_claim_index(claims: DataFrame, path: str | None = None) -> BucketedTable:
    """Build a new bucketed index of claimed key hashes, by default in the shared scratch directory."""
    spark = claims.sparkSession
    index = BucketedTable(
        spark,
        path or new_scratch_dir(spark),
        _HASH_SCHEMA,
        "key_hash",
        choose_bucket_count(claims),
    )
    index.append(_get_distinct_key_hashes(claims))
    return index


def get_current_index(store: Store) -> BucketedTable | None:
    """Bring the store's claim index up to date and return it, or None if there are no claims."""
    claims = store.table(CLAIMS.name)
    if not claims.paths:
        return None
    index_dir, num_buckets, num_appends = store.progress(
        _INDEX_PROGRESS_KEY, (None, 0, 0)
    )
    indexed_paths = {
        path
        for i in range(num_appends)
        for path in store.progress(f"{_INDEX_PROGRESS_KEY} {i}")
    }
    new_paths = sorted(set(claims.paths) - indexed_paths)

    if (
        indexed_paths
        and indexed_paths.issubset(claims.paths)
        and num_appends <= MAX_APPENDS
    ):
        index = BucketedTable(
            store.spark,
            f"{store.root}/{index_dir}",
            _HASH_SCHEMA,
            "key_hash",
            num_buckets,
        )
        if not new_paths:
            return index
        index.append(_get_distinct_key_hashes(claims.at(new_paths).read()))
    else:
        index_dir, num_appends, new_paths = (
            f"_indexes/{CLAIMS.name}/{uuid.uuid4().hex}",
            0,
            claims.paths,
        )
        index = build_claim_index(claims.read(), f"{store.root}/{index_dir}")
    store.commit(
        [],
        {
            _INDEX_PROGRESS_KEY: (index_dir, index.buckets, num_appends + 1),
            f"{_INDEX_PROGRESS_KEY} {num_appends}": new_paths,
        },
    )
    return index


def _get_distinct_key_hashes(claims: DataFrame) -> DataFrame:
    return get_business_key_claims(claims).select("key_hash").distinct()
