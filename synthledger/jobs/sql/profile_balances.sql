-- Credits, debits and balance over the entries that are live on 2024-07-01.
SELECT accounted_for_bs_profile_id,
       bonus_type_id,
       count(*) AS row_count,
       coalesce(sum(amount) FILTER (amount > 0), 0)::BIGINT AS credits,
       coalesce(sum(amount) FILTER (amount < 0), 0)::BIGINT AS debits,
       credits + debits AS balance
FROM bonus_ledger
WHERE cancelled = false AND (date_of_expire IS NULL OR date_of_expire >= DATE '2024-07-01')
GROUP BY accounted_for_bs_profile_id, bonus_type_id
