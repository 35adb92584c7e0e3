-- The profiles and bonus types whose running balance was negative at some moment.
SELECT accounted_for_bs_profile_id,
       bonus_type_id,
       min(booked_at::DATE) FILTER (balance < 0) AS first_overdrawn_on,
       min(balance)::BIGINT AS lowest_balance,
       sum(amount)::BIGINT AS final_balance
FROM (
    SELECT *,
           coalesce(date, created_at, ingested_at) AS booked_at,
           sum(amount) OVER (
               PARTITION BY accounted_for_bs_profile_id, bonus_type_id
               ORDER BY coalesce(date, created_at, ingested_at) NULLS LAST
           ) AS balance
    FROM bonus_ledger
    WHERE cancelled = false
)
GROUP BY accounted_for_bs_profile_id, bonus_type_id
HAVING lowest_balance < 0
