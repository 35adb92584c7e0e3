-- The first delivered entry of each requested id. Ordering by the row compares all its columns.
SELECT *
FROM bonus_ledger AS entry
WHERE id <> '' AND id IN (SELECT entry_id FROM api_calls WHERE operation = 'by_id')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at NULLS LAST, entry) = 1
