-- Entries and points of the 100 busiest document types in the reporting period.
SELECT registrar_type_id,
       count(*) AS row_count,
       sum(amount)::BIGINT AS total_amount,
       row_number() OVER (ORDER BY count(*) DESC, registrar_type_id)::INT AS position
FROM bonus_ledger
WHERE date BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-05-31'
  AND registrar_type_id IS NOT NULL
GROUP BY registrar_type_id
QUALIFY position <= 100
