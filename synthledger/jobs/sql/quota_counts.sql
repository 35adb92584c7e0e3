-- How often live documents of the requested types use each quota.
SELECT registrar_type_id, bs_quota_id, count(*) AS row_count
FROM bonus_ledger
WHERE "row" = 1
  AND bs_quota_id IS NOT NULL
  AND cancelled = false
  AND registrar_type_id IN (SELECT doc_type_id FROM api_calls WHERE operation = 'quota_counts')
GROUP BY registrar_type_id, bs_quota_id
