-- The dated entries of each requested id; the answer is the same under every layout.
SELECT unnest(['none', 'bucket32', 'month', 'prefix', 'month_prefix', 'prefix_month']) AS layout,
       entry_id,
       count(date) AS matches,
       min(date) AS first_dt
FROM (SELECT DISTINCT entry_id FROM api_calls WHERE operation = 'by_id' AND entry_id IS NOT NULL)
LEFT JOIN bonus_ledger ON id = entry_id AND id <> ''
GROUP BY entry_id
