"""Reconcile claims with the ledger: check that writes arrived and all keys are claimed and unique."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from synthledger.functions.draws import RandomStream
from synthledger.functions.keys import (
    explode_stored_key_hashes,
    bulk_load_hash,
    explode_key_hashes,
    single_write_hash,
)
from synthledger.functions.times import (
    EPOCH,
    millis_between,
    seconds_between,
    timestamp_literal,
    utc_now,
)
from synthledger.operators import outbox
from synthledger.operators.checks import get_business_key_claims
from synthledger.operators.frames import union_all
from synthledger.operators.ingest import claim_rows
from synthledger.operators.joins import matching, skew_aware_join, prefilter_by_keys
from synthledger.operators.sagas import COMMITTED, get_current_status
from synthledger.schemas import BUSINESS_KEY, CLAIMS
from synthledger.session import materialize
from synthledger.sources.store import Store

DEADLINE_SECONDS = 30

_CLAIM_EVENT_EXPRS = ("key_hash", "created_at AS time", "id AS claim_id")
_HEX_DIGEST_PATTERN = r"\A(?:[0-9a-f]{32}){1,2}\z"


def _filter_complete_keys(ledger: DataFrame) -> DataFrame:
    return ledger.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in BUSINESS_KEY))


def _get_deliveries(ledger: DataFrame) -> DataFrame:
    """Return `key_hash` and `ingested_at` for entries with a complete key, in both hash formats."""
    return _filter_complete_keys(ledger).select(
        explode_key_hashes().alias("key_hash"), "ingested_at"
    )


def check_arrivals(
    claims: DataFrame, ledger: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Report per claim whether its key is in the ledger, its delay, and if it met the deadline."""
    writes_df = get_business_key_claims(claims).select("id", "key_hash", "created_at")
    arrivals_df = (
        prefilter_by_keys(_get_deliveries(ledger), writes_df.select("key_hash"))
        .groupBy("key_hash")
        .agg(F.min("ingested_at").alias("ingested_at"), count("*").alias("entries"))
    )
    elapsed_ms = millis_between(col("created_at"), col("ingested_at"))
    delay_ms = when(elapsed_ms < 0, 0).otherwise(elapsed_ms)
    return skew_aware_join(writes_df, arrivals_df, ["key_hash"], "left").select(
        col("id").alias("claim_id"),
        col("entries").isNotNull().alias("in_ledger"),
        delay_ms.alias("delay_ms"),
        coalesce(delay_ms <= deadline_seconds * 1000, lit(False)).alias("found"),
    )


def summarise_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Aggregate `check_arrivals` output into one row with the on-time count and mean delay."""
    total, found = count("*"), count_if("found")
    return arrivals_df.agg(
        total.alias("total"),
        found.alias("found"),
        (total - found).alias("not_found"),
        try_divide(found * 100.0, total).alias("success_rate"),
        zeroifnull(avg(when(col("found"), col("delay_ms")))).alias("avg_delay_ms"),
    )


def build_write_events(claims: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union timestamped claims and deliveries as `key_hash`, `time` and `claim_id` (null for deliveries)."""
    writes_df = get_business_key_claims(claims).selectExpr(*_CLAIM_EVENT_EXPRS)
    events = union_all(
        [writes_df, _get_deliveries(ledger).withColumnRenamed("ingested_at", "time")]
    )
    return events.filter(col("time").isNotNull())


def confirmations(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Return `claim_id` and `delay_ms` for claims whose key was next delivered within the deadline.

    Time is bucketed into slots the length of the deadline, and each claim looks for the next
    delivery in its own slot and the following one. A window partition holds a key's distinct
    timestamps within one slot, which spreads hot keys across partitions and avoids a pairwise join
    of claims and deliveries. Deliveries before the first claim or past the last claim's deadline
    are filtered out before the shuffle.
    """
    time, is_claim = col("time"), col("is_claim")
    latest_first = Window.partitionBy("key_hash", "slot").orderBy(time.desc())
    claims = events.filter(isnotnull("claim_id"))
    min_time, max_time = (
        claims.agg(agg_func(time)).scalar() for agg_func in (F.min, F.max)
    )
    delays_df = (
        events.filter(
            time.between(min_time, max_time + dt.timedelta(seconds=deadline_seconds))
        )
        .select("key_hash", "time", isnotnull("claim_id").alias("is_claim"))
        .distinct()
        .withColumn("slot", _explode_time_slots(is_claim, deadline_seconds))
        .withColumn("delivery", F.min(when(~is_claim, time)).over(latest_first))
        .filter(is_claim & (seconds_between(time, col("delivery")) <= deadline_seconds))
        .groupBy("key_hash", "time")
        .agg(F.min(millis_between(time, col("delivery"))).alias("delay_ms"))
    )
    return skew_aware_join(claims, delays_df, ["key_hash", "time"], "inner").select(
        "claim_id", "delay_ms"
    )


def aggregate_confirmations_by_slot(
    events: DataFrame, deadline_seconds: int = DEADLINE_SECONDS
) -> DataFrame:
    """Compute `confirmations` as a single aggregation that a streaming query can update per key.

    A claim's `key_hash` and `time` appear once for each of its two slots that confirms it; the
    smaller `delay_ms` is the correct one. A group holds only a key's distinct timestamps within one
    slot, so its size is bounded by the timestamp resolution, no matter how many rows share the key.
    `claim_id` is null if a slot has several claims, which violates the uniqueness constraint; see
    `with_claim_ids`.

    Key hashes dominate the shuffle and state size, so they are grouped as binary, which is half the
    size of hex text. A `key_hash` in any other format remains a string.
    """
    time = col("time")
    is_claim = isnotnull("claim_id")
    event_struct = struct(time, (~is_claim).alias("is_delivery"))
    digest = when(col("key_hash").rlike(_HEX_DIGEST_PATTERN), unhex("key_hash"))
    slotted_df = (
        events.withColumn("digest", digest)
        .withColumn("other_key", when(isnull("digest"), col("key_hash")))
        .withColumn("slot", _explode_time_slots(is_claim, deadline_seconds))
    )
    # Group by slot first so that each task emits rows in time order, which compresses better.
    grouped_df = slotted_df.groupBy("slot", "digest", "other_key").agg(
        when(F.min("claim_id") == F.max("claim_id"), F.min("claim_id")).alias(
            "claim_id"
        ),
        sort_array(collect_set(event_struct)).alias("moments"),
    )

    def with_next_delivery(claim: Column, claim_index: Column) -> Column:
        delivery = get("deliveries", claim["moments_before"] - claim_index)
        return struct(claim["time"].alias("time"), delivery["time"].alias("delivery"))

    indexed_events = transform(
        "moments", lambda event, i: event.withField("moments_before", i)
    )
    claim_deliveries = transform(
        F.filter(indexed_events, lambda event: ~event["is_delivery"]),
        with_next_delivery,
    )
    delivery = col("delivery")
    key_hash = coalesce("other_key", lower(F.hex("digest"))).alias("key_hash")
    return (
        grouped_df.withColumn(
            "deliveries", F.filter("moments", lambda event: event["is_delivery"])
        )
        .select("digest", "other_key", "claim_id", inline(claim_deliveries))
        .filter(seconds_between(time, delivery) <= deadline_seconds)
        .select(
            key_hash,
            "time",
            "claim_id",
            millis_between(time, delivery).alias("delay_ms"),
        )
    )


def with_claim_ids(
    confirmed: DataFrame, read_claims: Callable[[], DataFrame]
) -> DataFrame:
    """Resolve rows from `aggregate_confirmations_by_slot` to `claim_id` and `delay_ms` for each claim.

    The claims are read only if a row has no id, and a large number of them is joined across many tasks.
    """
    observation = Observation()
    is_missing_id = isnull("claim_id")
    result_df = materialize(
        confirmed.observe(observation, count_if(is_missing_id).alias("unnamed"))
    )
    if observation.get["unnamed"]:
        claims = get_business_key_claims(read_claims()).selectExpr(*_CLAIM_EVENT_EXPRS)
        missing_id_df = result_df.filter(is_missing_id).drop("claim_id")
        resolved_df = skew_aware_join(
            claims, missing_id_df, ["key_hash", "time"], "inner"
        )
        result_df = result_df.filter(~is_missing_id).unionByName(resolved_df)
    return result_df.select("claim_id", "delay_ms")


def _explode_time_slots(is_claim: Column, deadline_seconds: int) -> Column:
    """Explode an event into the slot containing its `time` and, for a claim, the next slot too."""
    epoch_seconds = seconds_between(timestamp_literal(EPOCH), col("time"))
    slot = floor(epoch_seconds / deadline_seconds).cast("bigint")
    return explode(sequence(slot, slot + is_claim.cast("int")))


def find_lost_writes(
    claims: DataFrame, saga_log: DataFrame, ledger: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return the claims of committed writes whose key is neither in the ledger nor pending delivery.

    Such a key cannot be written again, even though its points were never recorded. `undeliverable`
    means the write is in a queue item that will be rejected when the queue is drained. Delivery
    stores empty key strings as null, so a null key field matches both null and the empty string.
    """
    queued_df = outbox.decode(queue).select(*BUSINESS_KEY, "reason")
    delivery_status_df = (
        union_all([ledger.select(*BUSINESS_KEY), queued_df])
        .select(explode_stored_key_hashes().alias("key_hash"), "reason")
        .groupBy("key_hash")
        .agg(bool_or(isnull("reason")).alias("arrives"))
    )
    committed_df = (
        get_current_status(saga_log)
        .filter(col("status") == COMMITTED)
        .select("saga_id")
    )
    joined_df = skew_aware_join(
        get_business_key_claims(claims), delivery_status_df, ["key_hash"], "left"
    )
    missing_df = joined_df.filter(~col("arrives").eqNullSafe(True)).select(
        col("id").alias("claim_id"),
        "saga_id",
        "created_at",
        col("arrives").isNotNull().alias("undeliverable"),
    )
    return matching(materialize(missing_df), committed_df)


def find_unclaimed_keys(ledger: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ledger's complete business keys that have no claim in either hash format."""
    claimed_df = get_business_key_claims(claims).select("key_hash").distinct()
    return (
        _filter_complete_keys(ledger)
        .select(*BUSINESS_KEY)
        .distinct()
        .withColumn("key_hash", bulk_load_hash())
        .join(claimed_df.filter(length("key_hash") == 32), "key_hash", "anti")
        .withColumn("key_hash", single_write_hash())
        .join(claimed_df.filter(length("key_hash") == 64), "key_hash", "anti")
        .select(*BUSINESS_KEY, "key_hash")
    )


def backfill_claims(store: Store, ledger: DataFrame) -> DataFrame:
    """Claim the keys of entries that bypassed the checks, and return those keys."""
    store.create(CLAIMS)
    unclaimed_df = materialize(find_unclaimed_keys(ledger, store.read(CLAIMS.name)))
    claim_id = RandomStream("backfilled claim", *BUSINESS_KEY).uuid()
    backfill_df = unclaimed_df.withColumn("saga_id", lit(None))
    store.append(
        {CLAIMS.name: claim_rows(backfill_df, claim_id, timestamp_literal(utc_now()))}
    )
    return unclaimed_df


def find_duplicate_keys(ledger: DataFrame) -> DataFrame:
    """Return the business keys shared by multiple entry ids, which violates the uniqueness constraint."""
    by_key = _filter_complete_keys(ledger).groupBy(*BUSINESS_KEY)
    key_stats_df = by_key.agg(
        count_distinct("id").alias("distinct_ids"),
        count("*").alias("row_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    return key_stats_df.filter(col("distinct_ids") > 1)


def deduplicate_redeliveries(ledger: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `ingested_at`, keeping the earliest and counting `copies`."""
    entry_columns = [name for name in ledger.columns if name != "ingested_at"]
    deduplicated_df = ledger.groupBy(*entry_columns).agg(
        F.min("ingested_at").alias("ingested_at"), count("*").alias("copies")
    )
    return deduplicated_df.select(*ledger.columns, "copies")
