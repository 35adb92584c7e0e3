-- Per claim, whether and when its key reached the ledger.
WITH deliveries AS (
    SELECT unnest([
               sha256('registrar_id:' || registrar_id || '|registrar_type_id:' || registrar_type_id
                      || '|row:' || "row"),
               md5(registrar_type_id || '|' || registrar_id || '|' || "row")
           ]) AS key_fields_hash,
           ingested_at
    FROM bonus_ledger
), checked AS (
    SELECT id AS claim_id,
           count(deliveries.key_fields_hash) > 0 AS in_ledger,
           epoch_us(min(ingested_at)) - epoch_us(created_at) AS micros,
           if(micros < 0, 0, micros // 1000) AS delay_ms
    FROM key_claims
    LEFT JOIN deliveries USING (key_fields_hash)
    WHERE name_of_uniqueness = 'registrar_unique'
    GROUP BY id, created_at
)
SELECT claim_id, in_ledger, delay_ms, coalesce(delay_ms <= 30000, false) AS found
FROM checked
