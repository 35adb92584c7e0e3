-- How each saga that was left pending is settled.
WITH queued AS (
    SELECT CASE WHEN json_valid(payload) THEN payload::JSON -> 'values' END AS fields
    FROM outbox_queue
), known_keys (kind, document, line) AS (
    SELECT registrar_type_id, registrar_id, "row"::VARCHAR
    FROM bonus_ledger
    UNION
    SELECT fields ->> 'registrar_type_id', fields ->> 'registrar_id',
           try_cast(fields ->> 'row' AS INTEGER)::VARCHAR
    FROM queued
    WHERE json_type(fields) = 'OBJECT'
      AND ((fields ->> 'row') IS NULL
           OR try_cast(fields ->> 'row' AS INTEGER) = try_cast(fields ->> 'row' AS DOUBLE))
), known_hashes AS (
    SELECT unnest([
        sha256('registrar_id:' || coalesce(document, 'null') || '|registrar_type_id:'
               || coalesce(kind, 'null') || '|row:' || coalesce(line, 'null')),
        md5(concat(kind, '|', document, '|', line))
    ])
    FROM known_keys
), evidence AS (
    SELECT saga_id,
           (SELECT count(*) FROM key_claims WHERE saga_id = saga.saga_id) AS claims,
           (SELECT count(*)
            FROM key_claims
            WHERE saga_id = saga.saga_id
              AND name_of_uniqueness = 'registrar_unique'
              AND key_fields_hash IN (FROM known_hashes)) AS arrived,
           (SELECT count(*) FROM balance_checks WHERE saga_id = saga.saga_id) AS balance_rows
    FROM (SELECT saga_id FROM saga_log GROUP BY saga_id HAVING bool_and(status = 'pending')) AS saga
)
SELECT saga_id,
       if(arrived > 0, 'committed', 'rolled_back') AS status,
       claims,
       arrived,
       balance_rows,
       if(arrived > 0, claims + balance_rows, 0) AS rows_left
FROM evidence
