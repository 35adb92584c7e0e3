-- The sagas that are unknown, stuck, leaking or incomplete.
WITH sagas (saga_id, status) AS (
    SELECT saga_id,
           first(status ORDER BY status = 'pending', updated_at DESC NULLS LAST, status DESC)
    FROM saga_log
    GROUP BY saga_id
)
SELECT saga_id,
       status,
       coalesce(claim_count, 0) AS claims,
       coalesce(balance_count, 0) AS balance_rows,
       CASE WHEN status IS NULL THEN 'unknown_saga'
            WHEN status = 'pending' THEN 'stuck'
            WHEN status = 'rolled_back' AND claims + balance_rows > 0 THEN 'leak'
            WHEN status = 'committed' AND (claims = 0 OR claims <> balance_rows) THEN 'incomplete'
       END AS finding
FROM sagas
FULL JOIN (SELECT saga_id, count(*) AS claim_count FROM key_claims GROUP BY ALL) USING (saga_id)
FULL JOIN (
    SELECT saga_id, count(*) AS balance_count FROM balance_checks GROUP BY ALL
) USING (saga_id)
WHERE saga_id IS NOT NULL AND finding IS NOT NULL
