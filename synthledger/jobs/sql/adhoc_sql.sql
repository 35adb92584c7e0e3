-- Credit entries per document type, and the number of claims.
SELECT 'bonus_ledger' AS source, registrar_type_id, count(*) AS row_count
FROM bonus_ledger
WHERE amount > 0 AND registrar_type_id IS NOT NULL
GROUP BY registrar_type_id
UNION ALL
SELECT 'key_claims', NULL, count(*) FROM key_claims
