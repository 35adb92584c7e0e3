-- The outbox backlog per operation type and in total.
SELECT kind AS operation_type,
       count(*) AS pending,
       min(id) AS min_id,
       max(id) AS max_id,
       min(created_at) AS oldest,
       max(created_at) AS newest
FROM (SELECT *, if(operation_type = '', 'UNKNOWN', operation_type) AS kind FROM outbox_queue)
GROUP BY ROLLUP (kind)
