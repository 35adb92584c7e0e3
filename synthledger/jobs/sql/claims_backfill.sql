-- The ledger's complete business keys that are claimed under neither fingerprint.
WITH claimed AS (
    SELECT key_fields_hash FROM key_claims WHERE name_of_uniqueness = 'registrar_unique'
)
SELECT DISTINCT registrar_type_id, registrar_id, "row",
       sha256('registrar_id:' || registrar_id || '|registrar_type_id:' || registrar_type_id
              || '|row:' || "row") AS key_hash
FROM bonus_ledger
WHERE key_hash IS NOT NULL
  AND key_hash NOT IN (FROM claimed)
  AND md5(registrar_type_id || '|' || registrar_id || '|' || "row") NOT IN (FROM claimed)
