-- Entries and points of the reporting period's last 100 business days.
SELECT date::DATE AS day,
       count(*) AS row_count,
       sum(amount)::BIGINT AS total_amount,
       row_number() OVER (ORDER BY date::DATE DESC)::INT AS position
FROM bonus_ledger
WHERE date BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-05-31'
GROUP BY date::DATE
QUALIFY position <= 100
