-- The outcome of each staged row when the first bad batch ends the load.
WITH keyed AS (
    SELECT *, md5(concat(registrar_type_id, '|', registrar_id, '|', "row")) AS key_hash
    FROM staged_rows
), violations AS (
    SELECT batch_id
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY key_hash ORDER BY batch_id) > 1
         OR amount < 0
         OR key_hash IN (
                SELECT key_fields_hash FROM key_claims WHERE name_of_uniqueness = 'registrar_unique'
            )
)
SELECT id,
       batch_id,
       key_hash,
       CASE sign(batch_id - (SELECT min(batch_id) FROM violations))
            WHEN 0 THEN 'failed'
            WHEN 1 THEN 'not_run'
            ELSE 'committed'
       END AS outcome
FROM keyed
