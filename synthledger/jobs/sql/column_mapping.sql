-- The ledger with columns picked, renamed, cast and overridden.
SELECT id AS entry_id,
       registrar_type_id AS doc_type,
       registrar_id AS doc_id,
       "row"::BIGINT AS line_no,
       amount::DECIMAL(20, 2) AS points,
       created_at::DATE AS created_on,
       'mapped' AS action_source_id
FROM bonus_ledger
