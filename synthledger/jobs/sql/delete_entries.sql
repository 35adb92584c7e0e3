-- The ledger without the entries that a caller asked to delete.
SELECT *
FROM bonus_ledger
ANTI JOIN (FROM api_calls WHERE operation = 'delete' AND entry_id <> '') ON entry_id = id
