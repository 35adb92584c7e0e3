"""Batch operations on DataFrames and stored tables.

Synthetic data: generation, value_lists, transform, mapping, scenarios, batched_fill, ledger_fill.
Write path: checks, conflicts, ingest, bulk_load, entries, outbox, messages, profile_pool.
Write path monitoring: sagas, consistency, latency.
Read path: analytics, lookups, paging, reader, sampling, query_suite.
Table management: administration, edits, maintenance, partitioning, relayout.
Shared skew-safe utilities: joins, ranking, frames.
"""
