-- The sizes of the ledger, the check tables and the queue.
SELECT (SELECT count(*) FROM bonus_ledger) AS ledger_rows,
       (SELECT count(*) FROM key_claims) AS claim_rows,
       (SELECT count(*) FROM balance_checks) AS balance_rows,
       count(*) AS queue_rows,
       min(id) AS queue_min_id,
       max(id) AS queue_max_id,
       min(created_at) AS queue_oldest,
       max(created_at) AS queue_newest
FROM outbox_queue
