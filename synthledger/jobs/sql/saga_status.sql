-- Each saga's current status and its first and last times.
SELECT saga_id,
       first(status ORDER BY status = 'pending', updated_at DESC NULLS LAST, status DESC) AS status,
       min(created_at) AS created_at,
       max(updated_at) AS updated_at
FROM saga_log
GROUP BY saga_id
