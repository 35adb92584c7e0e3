-- The entries of requested pairs of profile and bonus type that are not cancelled.
SELECT *
FROM bonus_ledger AS entry
WHERE cancelled = false AND EXISTS (
    SELECT 1
    FROM api_calls AS asked
    WHERE asked.operation = 'active_by_bonus_type'
      AND asked.profile_id = entry.accounted_for_bs_profile_id
      AND asked.bonus_type_id = entry.bonus_type_id
)
