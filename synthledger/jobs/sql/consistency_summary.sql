-- The share of claims whose key reached the ledger within 30 seconds.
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
SELECT count(*) AS total,
       count(*) FILTER (delay_ms <= 30000) AS found,
       total - found AS not_found,
       100 * found / nullif(total, 0) AS success_rate,
       coalesce(avg(delay_ms) FILTER (delay_ms <= 30000), 0) AS avg_delay_ms
FROM checked
