"""Validated writes: validate requests, then record and deliver them in one atomic commit.

Every request is a saga. An accepted request writes a claim, a balance row and a delivery; a rejected
one records only its rejection reason. Everything is committed together, so no rollback is needed.

Request ids need only be unique within a run. The store assigns each request a surrogate key,
`source_id`, from which the ids of its saga, claim, entry, queue item and message are derived. It
equals the request id if that exceeds all earlier source ids; otherwise the whole run is offset.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from synthledger import schemas
from synthledger.functions.draws import RandomStream
from synthledger.functions.times import timestamp_literal, utc_now, truncate_to_second
from synthledger.operators import messages, outbox
from synthledger.operators.checks import (
    ACCEPTED,
    DUPLICATE,
    NEGATIVE,
    Claims,
    check_each,
)
from synthledger.operators.claim_index import get_current_index
from synthledger.operators.entries import create_entry_generator, normalise_entries
from synthledger.operators.frames import union_with_labels, union_all
from synthledger.operators.sagas import final_status
from synthledger.plans.generators import GenerationContext
from synthledger.schemas import (
    ACCEPTED_REQUESTS,
    BALANCES,
    CLAIMS,
    LEDGER,
    REJECTED_REQUESTS,
    SAGA_LOG,
    SOURCE_ID_COL,
)
from synthledger.sources.feeds import Feed
from synthledger.sources.store import Staged, Store, progress_key
from synthledger.sources.tables import TableDefinition

CheckFunction = Callable[..., DataFrame]

# Not scoped to a table, so that source ids are never reused after a table is truncated.
_LAST_WRITE_NUMBER_KEY = "last write number"


@dataclass(frozen=True)
class DeliveryTarget:
    """The target table for accepted requests and the transform that maps them to its schema."""

    table: TableDefinition
    shape: Callable[[DataFrame], DataFrame]


def _rename_to_entry_columns(accepted_df: DataFrame) -> DataFrame:
    return accepted_df.withColumnsRenamed(
        {"requested_at": "created_at", "decided_at": "ingested_at"}
    )


def make_ledger_target(context: GenerationContext) -> DeliveryTarget:
    """Create a target that writes full entries directly to the ledger. Null amounts become 0."""
    generator = create_entry_generator(context, "request")

    def to_ledger_entries(accepted_df: DataFrame) -> DataFrame:
        partial_df = normalise_entries(_rename_to_entry_columns(accepted_df)).fillna(
            {"amount": 0}
        )
        return generator.complete_for_writing(
            partial_df, *schemas.WRITE_TIMESTAMP_COLUMNS, SOURCE_ID_COL
        )

    return DeliveryTarget(LEDGER, to_ledger_entries)


def make_outbox_target(context: GenerationContext) -> DeliveryTarget:
    """Create a target that queues full entries as JSON, keyed by `source_id` to preserve order."""
    generator = create_entry_generator(context, "request")

    def to_outbox_items(accepted_df: DataFrame) -> DataFrame:
        entries_df = generator.complete(
            _rename_to_entry_columns(accepted_df),
            *schemas.WRITE_TIMESTAMP_COLUMNS,
            SOURCE_ID_COL,
        )
        return outbox.encode(
            entries_df, item_id=col(SOURCE_ID_COL), queued_at=col("ingested_at")
        )

    return DeliveryTarget(schemas.OUTBOX, to_outbox_items)


def make_broker_target() -> DeliveryTarget:
    """Create a target that publishes only the business key and amount. Null amounts become 0.

    The consumer populates the remaining columns.
    """

    def to_messages(accepted_df: DataFrame) -> DataFrame:
        filled_df = accepted_df.fillna({"amount": 0})
        return messages.encode(filled_df, col(SOURCE_ID_COL), sent_at=col("decided_at"))

    return DeliveryTarget(schemas.MESSAGES, to_messages)


def claim_rows(
    rows: DataFrame, claim_id: Column, claimed_at: Column, *extra_cols: str
) -> DataFrame:
    """Build one claim per row from its `key_hash` and `saga_id`, passing `extra_cols` through.

    Timestamps are truncated to seconds, as in the ledger; otherwise an entry could appear to
    precede its claim.
    """
    return rows.select(
        claim_id.alias("id"),
        lit(schemas.UNIQUE_CONSTRAINT_NAME).alias("name_of_uniqueness"),
        col("key_hash").alias("key_fields_hash"),
        truncate_to_second(claimed_at).alias("created_at"),
        "saga_id",
        *extra_cols,
    )


def get_known_claims(store: Store, prior_claims: Claims | None) -> list[Claims]:
    """Return the store's claims, plus the external `prior_claims` if given."""
    store_claims = get_current_index(store) or store.read(CLAIMS.name)
    return [store_claims] if prior_claims is None else [store_claims, prior_claims]


def _check_id() -> Column:
    """Return the id shared by a request's claim and its balance row."""
    return RandomStream("check", SOURCE_ID_COL).uuid()


@dataclass(frozen=True)
class CheckedWriter:
    """Validates requests against a store and delivers the accepted ones.

    `check` is `check_each` or `check_grouped`. `prior_claims` are external claims to validate
    against as well; for many runs or a stream, index them with `claim_index.build_claim_index`.
    """

    store: Store
    delivery: DeliveryTarget
    check: CheckFunction = check_each
    prior_claims: Claims | None = None

    def create_tables(self) -> None:
        tracking_tables = (
            CLAIMS,
            BALANCES,
            SAGA_LOG,
            ACCEPTED_REQUESTS,
            REJECTED_REQUESTS,
        )
        self.store.create(*tracking_tables, self.delivery.table)

    def write(
        self, requests_df: DataFrame, run_id: str, feed: Feed | None = None
    ) -> None:
        """Process requests, unless `run_id` has been committed since the claims were last cleared.

        The run's queue items or messages are then published to `feed`. Publishing is idempotent
        too, so a failure between the two steps can be recovered by retrying the call.
        """
        self.create_tables()
        table_name = self.delivery.table.name
        run_key = progress_key(CLAIMS.name, f"write {run_id}")
        if self.store.progress(run_key) is None:
            staged = self.stage(self.judge(requests_df), run_id)
            (delivered_paths,) = (
                change.added for change in staged.changes if change.table == table_name
            )
            self.store.commit(
                staged.changes, {**staged.progress, run_key: delivered_paths}
            )
        for path in self.store.progress(run_key) if feed else ():
            feed.publish(self.store.table(table_name).at([path]).read(), path)
            self.store.commit([], {run_key: []})

    def judge(self, requests_df: DataFrame) -> DataFrame:
        """Validate requests against the current claims, adding `key_hash` and `outcome`."""
        return self.check(requests_df, *get_known_claims(self.store, self.prior_claims))

    def stage(self, validated_df: DataFrame, run_id: str) -> Staged:
        """Stage all output rows of the validated requests for the caller to commit."""
        last_source_id = self.store.progress(_LAST_WRITE_NUMBER_KEY)
        observation = Observation()
        min_request_id = (
            None
            if last_source_id is None
            else validated_df.agg(F.min("request_id")).first()[0]
        )
        id_offset = (
            0 if min_request_id is None else max(0, last_source_id + 1 - min_request_id)
        )
        now = timestamp_literal(utc_now())
        enriched_df = validated_df.withColumn(
            SOURCE_ID_COL, col("request_id") + id_offset
        ).withColumns(
            {
                "run_id": lit(run_id),
                "saga_id": RandomStream("saga", SOURCE_ID_COL).uuid(),
                "decided_at": now,
            }
        )

        is_accepted = col("outcome") == ACCEPTED
        accepted_df = enriched_df.filter(is_accepted)
        sagas_df = enriched_df.observe(
            observation, F.max(SOURCE_ID_COL).alias("last")
        ).select(
            "saga_id",
            final_status(is_accepted),
            now.alias("created_at"),
            now.alias("updated_at"),
        )
        changes = self.store.stage(
            {
                self.delivery.table.name: self.delivery.shape(accepted_df),
                CLAIMS.name: claim_rows(accepted_df, _check_id(), now),
                BALANCES.name: accepted_df.select(
                    _check_id().alias("id"), "amount", "saga_id"
                ),
                SAGA_LOG.name: sagas_df,
                ACCEPTED_REQUESTS.name: accepted_df,
                REJECTED_REQUESTS.name: enriched_df.filter(~is_accepted),
            }
        )
        max_source_id = observation.get["last"]
        return Staged(
            changes,
            {} if max_source_id is None else {_LAST_WRITE_NUMBER_KEY: max_source_id},
        )


def with_request_ids(
    store: Store, rows: DataFrame, id_col: str = SOURCE_ID_COL
) -> DataFrame:
    """Add `run_id` and `request_id` to the entries, queue items or messages of validated writes."""
    accepted_df = store.read(ACCEPTED_REQUESTS.name).withColumnRenamed(
        SOURCE_ID_COL, id_col
    )
    return rows.join(accepted_df, id_col)


def get_ledger_outcomes(store: Store) -> DataFrame:
    """Return the outcome of each request sent to the ledger, derived from the stored tables.

    All rows have `run_id`, `request_id`, `key_hash` and `outcome`; accepted rows also have the
    columns of their ledger entry.
    """
    claims_df = store.read(CLAIMS.name).select(
        col("id").alias("_claim"), col("key_fields_hash").alias("key_hash")
    )
    accepted_df = (
        with_request_ids(store, store.read(LEDGER.name))
        .withColumn("_claim", _check_id())
        .join(claims_df, "_claim")
        .drop("_claim")
        .withColumn("outcome", lit(ACCEPTED))
    )
    rejected_df = store.read(REJECTED_REQUESTS.name).select(
        "run_id", "request_id", "key_hash", "outcome"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def reconcile_requests(
    store: Store,
    requests_df: DataFrame,
    run_id: str,
    group_col: str,
    **undelivered_ids: DataFrame,
) -> DataFrame:
    """Count a run's rejected, delivered and undelivered requests, grouped by `group_col`.

    Each keyword argument names an extra count column and supplies the source ids to count in it.
    Every request is looked up in the stored tables, so lost or duplicate writes show in the totals.
    """
    writes_df = union_all(
        [
            store.read(LEDGER.name).select(SOURCE_ID_COL, "amount"),
            *(
                union_with_labels("outcome", {name: ids_df.toDF(SOURCE_ID_COL)})
                for name, ids_df in undelivered_ids.items()
            ),
        ]
    )
    rejected_df = store.read(REJECTED_REQUESTS.name).select(
        "run_id", "request_id", "outcome"
    )
    results_df = union_all([rejected_df, with_request_ids(store, writes_df)]).filter(
        col("run_id") == run_id
    )
    request_groups_df = requests_df.select("request_id", group_col)
    outcome = col("outcome")
    # Count each request once, whether it matches zero, one or several result rows.
    row_number = F.row_number().over(
        Window.partitionBy("request_id").orderBy("request_id")
    )
    joined_df = request_groups_df.join(
        results_df.withColumn("_trace", row_number), "request_id", "left"
    )
    return joined_df.groupBy(group_col).agg(
        count_if(zeroifnull("_trace") <= 1).alias("requests"),
        count_if(outcome == DUPLICATE).alias("duplicates"),
        count_if(outcome == NEGATIVE).alias("negatives"),
        count("amount").alias("delivered"),
        zeroifnull(F.sum("amount")).alias("total_amount"),
        *(count_if(outcome == name).alias(name) for name in undelivered_ids),
    )
