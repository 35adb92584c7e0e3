"""Benchmark the ten operational queries on a stored ledger, using parameters from its data."""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, struct, xxhash64

from synthledger.functions.text import empty_to_null
from synthledger.operators import latency, lookups
from synthledger.operators.edits import update_where
from synthledger.operators.frames import union_with_labels
from synthledger.operators.ranking import rank_top_n
from synthledger.operators.reader import LedgerReader
from synthledger.schemas import OWNER_COL, PROFILE_COL
from synthledger.session import Stopwatch, run_concurrently, can_broadcast
from synthledger.sources.inputs import create_small_df

log = logging.getLogger(__name__)

MAX_PARAMETER_SETS = 50
KINDS_WITH_REPEATS = ("debit", "id")
GLIMPSED_ROWS = 20_000
DEFAULT_RUNS = 5
FAR_FUTURE = dt.date(2099, 1, 1)

# Pagination parameters for successive runs.
PROFILE_PAGE_STEP = 10
LIST_OFFSETS = (0, 100, 500, 1000, 2000)
LIST_LIMITS = (10, 20, 50)

# Column overrides that make an entry qualify for a parameter kind missing from the ledger.
_ACTIVE_FIELDS = {"cancelled": False}
_PROBE_DOCUMENT_FIELDS = {"registrar_type_id": "probe", "registrar_id": "probe"}
PATCHES = {
    "profile": _ACTIVE_FIELDS,
    "debit": {**_ACTIVE_FIELDS, "amount": -1},
    "quota": {**_ACTIVE_FIELDS, **_PROBE_DOCUMENT_FIELDS, "row": 1, "bs_quota_id": 1},
    "expiry": {"date_of_expire": FAR_FUTURE},
    "registrar": _PROBE_DOCUMENT_FIELDS,
}

Parameters = dict[str, list[tuple[str, ...]]]
LabelledQuery = tuple[str, Callable[[], DataFrame]]


def discover_parameters(
    ledger: DataFrame, limit: int = MAX_PARAMETER_SETS
) -> DataFrame:
    """Return, per `kind`, the first `limit` parameter tuples (`p1` to `p5`) that match rows."""
    active_df = ledger.filter(lookups.is_active())
    debit_cols = (
        "doc_to_track_id",
        "doc_to_track_type_id",
        PROFILE_COL,
        "bonus_type_id",
    )
    candidates = {
        "debit": ledger.filter(lookups.is_active_debit()).select(
            *debit_cols, coalesce("date_of_expire", lit(FAR_FUTURE))
        ),
        "profile": active_df.select(PROFILE_COL),
        "owner": active_df.select(OWNER_COL),
        "bonus_type": active_df.select(PROFILE_COL, "bonus_type_id"),
        "quota": ledger.filter(lookups.uses_quota()).select("registrar_type_id"),
        "expiry": ledger.select(PROFILE_COL, "date_of_expire"),
        "registrar": ledger.select("registrar_type_id", "registrar_id"),
        "id": ledger.select("id"),
    }
    is_small = can_broadcast(ledger)

    def select_parameter_sets(kind: str) -> DataFrame:
        param_cols = [
            f"p{index}" for index in range(1, len(candidates[kind].columns) + 1)
        ]
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in param_cols)
        params_df = candidates[kind].toDF(*param_cols).filter(not_null_filter)
        params_df = params_df.select(*(col(name).cast("string") for name in param_cols))
        if kind not in KINDS_WITH_REPEATS:
            params_df = (
                params_df if is_small else _contenders(params_df, limit)
            ).distinct()
        return rank_top_n(params_df, param_cols, limit).select("position", *param_cols)

    param_dfs = run_concurrently(ledger.sparkSession, select_parameter_sets, candidates)
    return union_with_labels("kind", dict(zip(candidates, param_dfs)))


def _contenders(params_df: DataFrame, limit: int) -> DataFrame:
    """Prune most string tuples that cannot be among the `limit` smallest distinct tuples.

    Any `limit` distinct tuples give an upper bound, so a small sample filters out nearly all other
    rows before the shuffle without changing the result.
    """
    sample = sorted(set(params_df.take(GLIMPSED_ROWS)))
    if not 0 < limit <= len(sample):
        return params_df
    upper_bound = [
        lit(value).alias(name) for name, value in sample[limit - 1].asDict().items()
    ]
    # The first predicate is implied by the second, but only the first can be pushed down to the scan.
    return params_df.filter(
        (params_df[0] <= upper_bound[0])
        & (struct(*params_df.columns) <= struct(*upper_bound))
    )


def _evaluate_and_count(rows: DataFrame) -> int:
    """Return the row count, computing a checksum to force evaluation of every column."""
    return rows.agg(count("*"), bit_xor(xxhash64("*"))).first()[0]


def benchmark_queries(
    spark: SparkSession, calls: Iterable[LabelledQuery], label: str
) -> DataFrame:
    """Run labelled queries sequentially and return latency statistics and total `rows` per label."""
    timings = []
    for name, query in calls:
        stopwatch = Stopwatch()
        row_count = _evaluate_and_count(query())
        timings.append({label: name, "duration_ms": stopwatch.ms, "rows": row_count})
    timings_df = create_small_df(
        spark, timings, f"{label} string, duration_ms double, rows bigint"
    )
    row_counts_df = timings_df.groupBy(label).agg(F.sum("rows").alias("rows"))
    return latency.summarise_latency(timings_df, label).join(row_counts_df, label)


def _iter_query_calls(
    reader: LedgerReader, parameters: Parameters, run: int
) -> Iterator[LabelledQuery]:
    queries = {
        "debits_by_document": ("debit", reader.debits_by_document),
        "profile_page": (
            "profile",
            partial(reader.profile_page, offset=run * PROFILE_PAGE_STEP),
        ),
        "active_by_profile": ("profile", reader.active_by_profile),
        "active_by_owner": ("owner", reader.active_by_owner),
        "active_by_bonus_type": ("bonus_type", reader.active_by_bonus_type),
        "unexpired_by_profile": ("expiry", reader.unexpired_by_profile),
        "quota_counts": ("quota", reader.quota_counts),
        "by_registrar": ("registrar", reader.by_registrar),
        "by_id": ("id", reader.by_id),
    }
    for name, (kind, query) in queries.items():
        if param_sets := parameters[kind]:
            yield name, partial(query, *param_sets[run % len(param_sets)])
    offset = LIST_OFFSETS[run % len(LIST_OFFSETS)]
    limit = LIST_LIMITS[run % len(LIST_LIMITS)]
    yield "list_page", partial(reader.list_page, offset, limit)
