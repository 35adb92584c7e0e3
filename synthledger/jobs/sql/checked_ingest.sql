-- The outcome of each write request, judged on its own in arrival order.
WITH keyed AS (
    SELECT *,
           sha256('registrar_id:' || coalesce(registrar_id, 'null')
                  || '|registrar_type_id:' || coalesce(registrar_type_id, 'null')
                  || '|row:' || coalesce("row"::VARCHAR, 'null')) AS key_hash
    FROM write_requests
), judged AS (
    SELECT *,
           CASE WHEN key_hash IN (SELECT key_fields_hash
                                  FROM key_claims
                                  WHERE name_of_uniqueness = 'registrar_unique')
                  OR bool_or(coalesce(amount, 0) >= 0) OVER earlier THEN 'duplicate'
                WHEN amount < 0 THEN 'negative_amount'
                ELSE 'accepted'
           END AS outcome
    FROM keyed
    WINDOW earlier AS (
        PARTITION BY key_hash ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT request_id,
       key_hash,
       outcome,
       CASE WHEN outcome = 'accepted' THEN coalesce(amount, 0) END AS ledger_amount
FROM judged
