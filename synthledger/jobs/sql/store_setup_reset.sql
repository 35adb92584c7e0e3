-- Each table's rows after each stage: full from stage 2 up to the stage that empties it.
WITH stages (stage, number) AS (
    VALUES ('created', 1), ('loaded', 2), ('setup_again', 3), ('checks_cleared', 4),
           ('ledger_cleared', 5)
), sizes (table_name, loaded_rows, emptied_in) AS (
    SELECT 'bonus_ledger', count(*), 5 FROM bonus_ledger
    UNION ALL SELECT 'key_claims', count(*), 4 FROM key_claims
    UNION ALL SELECT 'balance_checks', count(*), 4 FROM balance_checks
    UNION ALL SELECT 'outbox_queue', count(*), 4 FROM outbox_queue
    UNION ALL SELECT 'saga_log', count(*), NULL FROM saga_log
)
SELECT stage, table_name, if(number = 1 OR number >= emptied_in, 0, loaded_rows) AS row_count
FROM stages, sizes
