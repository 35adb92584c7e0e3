-- Per claim, the first delivery of its key in the following 30 seconds.
WITH deliveries AS (
    SELECT unnest([
               sha256('registrar_id:' || registrar_id || '|registrar_type_id:' || registrar_type_id
                      || '|row:' || "row"),
               md5(registrar_type_id || '|' || registrar_id || '|' || "row")
           ]) AS key_fields_hash,
           ingested_at
    FROM bonus_ledger
)
SELECT id AS claim_id, min(epoch_us(ingested_at) - epoch_us(created_at)) // 1000 AS delay_ms
FROM key_claims
JOIN deliveries USING (key_fields_hash)
WHERE name_of_uniqueness = 'registrar_unique'
  AND ingested_at BETWEEN created_at AND created_at + INTERVAL 30 SECOND
GROUP BY id
