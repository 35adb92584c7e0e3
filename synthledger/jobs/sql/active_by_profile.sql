-- The entries of requested profiles that are not cancelled.
SELECT *
FROM bonus_ledger AS entry
WHERE cancelled = false AND EXISTS (
    SELECT 1
    FROM api_calls AS asked
    WHERE asked.operation = 'active_by_profile'
      AND asked.profile_id = entry.accounted_for_bs_profile_id
)
