-- Per call, the live debits against its document, profile and bonus type.
SELECT asked.call_id, entry.amount
FROM api_calls AS asked
JOIN bonus_ledger AS entry
  ON entry.doc_to_track_id = asked.doc_id
 AND entry.doc_to_track_type_id = asked.doc_type_id
 AND entry.accounted_for_bs_profile_id = asked.profile_id
 AND entry.bonus_type_id = asked.bonus_type_id
WHERE asked.operation = 'debits_by_document'
  AND entry.amount < 0
  AND entry.cancelled = false
  AND (entry.date_of_expire IS NULL OR entry.date_of_expire >= asked.on_date)
