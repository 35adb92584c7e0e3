-- The entries of requested owners that are not cancelled.
SELECT *
FROM bonus_ledger AS entry
WHERE cancelled = false AND EXISTS (
    SELECT 1
    FROM api_calls AS asked
    WHERE asked.operation = 'active_by_owner'
      AND asked.profile_id = entry.bs_profile_id
)
