-- The business keys that several entry ids use.
SELECT registrar_type_id, registrar_id, "row",
       count(DISTINCT id) AS distinct_ids,
       count(*) AS row_count,
       min(amount) AS min_amount,
       max(amount) AS max_amount
FROM bonus_ledger
WHERE registrar_type_id IS NOT NULL AND registrar_id IS NOT NULL AND "row" IS NOT NULL
GROUP BY ALL
HAVING distinct_ids > 1
