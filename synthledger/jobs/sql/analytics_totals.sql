-- Amount statistics with none, either and both bounds of the reporting period.
WITH scopes (scope, needs_start, needs_end) AS (
    VALUES ('all', false, false), ('from', true, false), ('to', false, true),
           ('between', true, true)
)
SELECT scope,
       count(amount) AS row_count,
       sum(amount)::BIGINT AS sum_amount,
       avg(amount) AS avg_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount
FROM scopes
LEFT JOIN bonus_ledger
       ON (NOT needs_start OR date >= TIMESTAMP '2024-02-01')
      AND (NOT needs_end OR date <= TIMESTAMP '2024-05-31')
GROUP BY scope
