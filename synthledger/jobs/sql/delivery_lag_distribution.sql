-- Entries per whole second between the start of their write and their delivery.
SELECT floor((epoch_us(ingested_at) - epoch_us(created_at)) / 1e6)::BIGINT AS lag_seconds,
       count(*) AS row_count
FROM bonus_ledger
WHERE lag_seconds IS NOT NULL
GROUP BY lag_seconds
