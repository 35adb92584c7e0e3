-- The entries posted by requested documents.
SELECT *
FROM bonus_ledger AS entry
WHERE EXISTS (
    SELECT 1
    FROM api_calls AS asked
    WHERE asked.operation = 'by_registrar'
      AND asked.doc_type_id = entry.registrar_type_id
      AND asked.doc_id = entry.registrar_id
)
