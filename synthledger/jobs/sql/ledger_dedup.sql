-- One row for entries that differ only in their delivery time.
SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at, count(*) AS copies
FROM bonus_ledger
GROUP BY ALL
