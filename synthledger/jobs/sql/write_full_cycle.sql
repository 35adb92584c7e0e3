-- Per document type, how many requests are rejected and delivered.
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
SELECT registrar_type_id,
       count(*) AS requests,
       count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (outcome = 'negative_amount') AS negatives,
       count(*) FILTER (outcome = 'accepted') AS delivered,
       coalesce(sum(amount) FILTER (outcome = 'accepted'), 0)::BIGINT AS total_amount,
       0::BIGINT AS still_queued
FROM judged
GROUP BY registrar_type_id
