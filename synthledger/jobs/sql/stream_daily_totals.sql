-- Entries and points of every business day.
SELECT date::DATE AS day, count(*) AS row_count, sum(amount)::BIGINT AS total_amount
FROM bonus_ledger
WHERE date IS NOT NULL
GROUP BY day
