-- The busiest profile's entries, once per bucket count.
SELECT unnest([32, 64]) AS bucket_count, *
FROM bonus_ledger
WHERE accounted_for_bs_profile_id = (
    SELECT accounted_for_bs_profile_id AS profile
    FROM bonus_ledger
    GROUP BY profile
    ORDER BY count(*) DESC, profile
    LIMIT 1
)
