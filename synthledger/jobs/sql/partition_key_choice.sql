-- The rows that the logged calls would read under each candidate partition key.
WITH candidates (column_name, parameter, operations) AS (
    VALUES ('accounted_for_bs_profile_id', 'profile_id',
            ['debits_by_document', 'profile_page', 'active_by_profile', 'active_by_bonus_type',
             'unexpired_by_profile']),
           ('bs_profile_id', 'profile_id', ['active_by_owner']),
           ('id', 'entry_id', ['by_id', 'update', 'delete']),
           ('registrar_id', 'doc_id', ['by_registrar']),
           ('registrar_type_id', 'doc_type_id', ['by_registrar', 'quota_counts']),
           ('bonus_type_id', 'bonus_type_id', ['debits_by_document', 'active_by_bonus_type']),
           ('doc_to_track_id', 'doc_id', ['debits_by_document']),
           ('doc_to_track_type_id', 'doc_type_id', ['debits_by_document'])
), sizes AS (
    SELECT column_name, left(to_json(entry) ->> column_name, 2) AS prefix, count(*) AS row_count
    FROM candidates, bonus_ledger AS entry
    GROUP BY ALL
), uses AS (
    SELECT column_name,
           list_contains(operations, operation) AS filters,
           left(to_json(call) ->> parameter, 2) AS prefix
    FROM candidates, api_calls AS call
), costs AS (
    SELECT column_name,
           count(*) FILTER (filters) AS calls,
           sum(if(filters, row_count, (SELECT count(*) FROM bonus_ledger))) AS cost
    FROM uses
    LEFT JOIN sizes USING (column_name, prefix)
    GROUP BY column_name
)
SELECT column_name,
       count(row_count) AS partitions,
       coalesce(max(row_count), 0) AS largest_partition,
       coalesce(calls, 0) AS filtering_calls,
       coalesce(cost, 0)::BIGINT AS rows_read,
       (row_number() OVER (ORDER BY coalesce(cost, 0), column_name))::INTEGER AS position
FROM candidates
LEFT JOIN sizes USING (column_name)
LEFT JOIN costs USING (column_name)
GROUP BY column_name, calls, cost
