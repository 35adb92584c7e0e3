"""Assign a profile to each write request, usually a new one and occasionally an existing one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from synthledger.functions.draws import DEFAULT_SEED, RandomStream
from synthledger.operators.joins import skew_aware_join
from synthledger.operators.ranking import numbered, running_total
from synthledger.schemas import BOOLEAN, LONG, OWNER_COL, PROFILE_COL, STRING, record
from synthledger.session import materialize
from synthledger.sources.store import Store, progress_key
from synthledger.sources.tables import TableDefinition

REUSE_PROBABILITY = 0.1

# Slots are contiguous from 1, so sampling the pool uniformly is a join on a random slot number.
POOL = TableDefinition("profile_pool", record(slot=LONG, profile_id=STRING))
ASSIGNMENTS = TableDefinition(
    "profile_assignments",
    record(request_id=LONG, profile_id=STRING, reused=BOOLEAN, run_id=STRING),
)


def preload_pool(store: Store, profiles: DataFrame) -> None:
    """Initialize the pool, if empty, with the distinct values of a single-column DataFrame."""
    store.create(POOL)
    if not store.table(POOL.name).paths:
        profile_ids_df = profiles.toDF("profile_id").dropna().distinct()
        store.append({POOL.name: numbered(profile_ids_df, ["profile_id"], "slot")})


def assign_profiles(
    store: Store,
    requests: DataFrame,
    run_id: str,
    reuse_probability: float = REUSE_PROBABILITY,
    seed: int = DEFAULT_SEED,
) -> None:
    """Append a profile for each request to ASSIGNMENTS, and add the new profiles to the pool.

    Reused profiles are sampled uniformly from the pool as of that request, in `request_id` order.
    Whether a request gets a new profile depends only on its id, so the pool size at each request is
    a running total and all samples can be drawn in parallel. A committed `run_id` is skipped.
    """
    store.create(POOL, ASSIGNMENTS)
    run_key = progress_key(ASSIGNMENTS.name, run_id)
    if store.progress(run_key):
        return
    pool_df = store.read(POOL.name)
    initial_pool_size = pool_df.count()
    # Seed with the pool size so that a later run does not regenerate the same profile ids.
    rng = RandomStream(seed, "request_id") / "profiles" / initial_pool_size

    is_reused = (rng / "reuse").chance(reuse_probability)
    if not initial_pool_size:
        is_reused &= col("request_id") > requests.agg(F.min("request_id")).scalar()
    flagged_df = requests.select("request_id", is_reused.alias("reused"))
    pool_size = col("running_total") + initial_pool_size
    slot = when(col("reused"), (rng / "slot").below(pool_size) + 1).otherwise(pool_size)
    request_slots_df = materialize(
        running_total(flagged_df, (~col("reused")).cast("int"), ["request_id"]).select(
            "request_id", "reused", slot.alias("slot")
        )
    )

    new_profiles_df = request_slots_df.filter(~col("reused")).withColumn(
        "profile_id", (rng / "fresh").uuid()
    )
    updated_pool_df = pool_df.unionByName(new_profiles_df.select(*pool_df.columns))
    reused_profiles_df = skew_aware_join(
        request_slots_df.filter("reused"), updated_pool_df, ["slot"], "inner"
    )
    assignments_df = new_profiles_df.unionByName(reused_profiles_df).withColumn(
        "run_id", lit(run_id)
    )
    store.append(
        {POOL.name: new_profiles_df, ASSIGNMENTS.name: assignments_df}, {run_key: True}
    )


def assignments(store: Store, run_id: str) -> DataFrame:
    """Return `request_id`, `profile_id` and `reused` for each request in a run."""
    return store.table(ASSIGNMENTS.name).where_equal("run_id", run_id).drop("run_id")


def with_profiles(store: Store, requests: DataFrame, run_id: str) -> DataFrame:
    """Add each request's assigned profile as both the owner and the profile column."""
    assignments_df = assignments(store, run_id).select(
        "request_id",
        *(col("profile_id").alias(name) for name in (OWNER_COL, PROFILE_COL)),
    )
    return requests.join(assignments_df, "request_id")
