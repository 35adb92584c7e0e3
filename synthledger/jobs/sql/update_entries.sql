-- The ledger with the last complete correction of each id applied.
WITH corrections AS (
    SELECT *
    FROM api_calls
    WHERE operation = 'update'
      AND entry_id <> ''
      AND new_amount IS NOT NULL
      AND doc_id IS NOT NULL
      AND doc_type_id IS NOT NULL
      AND bonus_type_id IS NOT NULL
    QUALIFY call_id = max(call_id) OVER (PARTITION BY entry_id)
)
SELECT bonus_ledger.* REPLACE (
           new_amount AS amount,
           false AS cancelled,
           on_date AS date_of_expire,
           doc_id AS doc_to_track_id,
           doc_type_id AS doc_to_track_type_id,
           corrections.bonus_type_id AS bonus_type_id
       )
FROM bonus_ledger
JOIN corrections ON entry_id = id
UNION ALL
SELECT *
FROM bonus_ledger
ANTI JOIN corrections ON entry_id = id
