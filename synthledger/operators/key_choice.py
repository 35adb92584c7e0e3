"""Choose a partition key based on the observed query workload."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from synthledger.functions.columns import column
from synthledger.operators.frames import union_with_labels
from synthledger.operators.ranking import rank_top_n
from synthledger.schemas import OWNER_COL, PROFILE_COL


@dataclass(frozen=True)
class PartitionKeyCandidate:
    """A candidate partition column, which calls to `operations` filter by their `parameter`."""

    column: str
    parameter: str
    operations: tuple[str, ...]


_DEBITS = "debits_by_document"
_BY_TYPE = "active_by_bonus_type"
LEDGER_CANDIDATES = (
    PartitionKeyCandidate(
        PROFILE_COL,
        "profile_id",
        (
            _DEBITS,
            _BY_TYPE,
            "profile_page",
            "active_by_profile",
            "unexpired_by_profile",
        ),
    ),
    PartitionKeyCandidate(OWNER_COL, "profile_id", ("active_by_owner",)),
    PartitionKeyCandidate("id", "entry_id", ("by_id", "update", "delete")),
    PartitionKeyCandidate("registrar_id", "doc_id", ("by_registrar",)),
    PartitionKeyCandidate(
        "registrar_type_id", "doc_type_id", ("by_registrar", "quota_counts")
    ),
    PartitionKeyCandidate("bonus_type_id", "bonus_type_id", (_DEBITS, _BY_TYPE)),
    PartitionKeyCandidate("doc_to_track_id", "doc_id", (_DEBITS,)),
    PartitionKeyCandidate("doc_to_track_type_id", "doc_type_id", (_DEBITS,)),
)


def rank_partition_keys(
    rows: DataFrame,
    calls_df: DataFrame,
    candidates: Sequence[PartitionKeyCandidate] = LEDGER_CANDIDATES,
    prefix_length: int = 2,
) -> DataFrame:
    """Rank candidates by the total `rows_read` if the table were partitioned by their prefix.

    A call that filters on the column reads only its parameter's partition, or nothing if the
    parameter is null; any other call is a full scan. Null values get their own partition.
    `position` 1 reads the fewest rows. The ranking stays exact even when `rows_read` overflows
    64 bits and is returned as null.

    Each input is scanned once and aggregated to counts per prefix, so calls are never joined to rows.
    """

    def get_prefix(col_name: str) -> Column:
        return substring(column(col_name), 1, prefix_length).alias("prefix")

    def build_filter_struct(candidate: PartitionKeyCandidate) -> Column:
        has_filter = col("operation").isin(*candidate.operations).eqNullSafe(True)
        filter_prefix = when(has_filter, get_prefix(candidate.parameter))
        return struct(filter_prefix.alias("prefix"), has_filter.alias("filters"))

    def explode_by_candidate(df: DataFrame, structs: list[Column]) -> DataFrame:
        return df.select(posexplode(array(*structs))).select("pos", "col.*")

    dfs_by_kind = {
        "stored": explode_by_candidate(
            rows, [struct(get_prefix(candidate.column)) for candidate in candidates]
        ),
        "asked": explode_by_candidate(
            calls_df, list(map(build_filter_struct, candidates))
        ),
        "listed": rows.sparkSession.range(len(candidates)).toDF("pos"),
    }
    grouped = union_with_labels("kind", dfs_by_kind).groupBy("pos", "prefix")
    counts_df = grouped.agg(
        count_if(col("kind") == "stored").alias("rows"),
        count_if("filters").alias("filtering"),
        count_if(~col("filters")).alias("scanning"),
    )
    partition_size = col("rows").cast("decimal(18,0)")
    pruned_scan_rows = F.sum(
        when(isnotnull("prefix"), partition_size * col("filtering")).otherwise(0)
    )
    candidate_name = lit([candidate.column for candidate in candidates])[
        col("pos").cast("int")
    ]
    costs_df = counts_df.groupBy(candidate_name.alias("column_name")).agg(
        count_if(partition_size > 0).alias("partitions"),
        F.max("rows").alias("largest_partition"),
        F.sum("filtering").alias("filtering_calls"),
        (pruned_scan_rows + F.sum(partition_size) * F.sum("scanning")).alias(
            "rows_read"
        ),
    )
    ranked_df = rank_top_n(costs_df, ["rows_read", "column_name"], len(candidates))
    return ranked_df.withColumn("rows_read", col("rows_read").try_cast("long"))
