-- The claims and balance rows that do not belong to a rolled-back saga.
WITH sagas (saga_id, status) AS (
    SELECT saga_id,
           first(status ORDER BY status = 'pending', updated_at DESC NULLS LAST, status DESC)
    FROM saga_log
    GROUP BY saga_id
)
SELECT *
FROM (
    SELECT 'key_claims' AS table_name, id, saga_id FROM key_claims
    UNION ALL
    SELECT 'balance_checks', id, saga_id FROM balance_checks
)
ANTI JOIN (FROM sagas WHERE status = 'rolled_back') USING (saga_id)
