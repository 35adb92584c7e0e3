-- Per requested profile and day, the entries that expire then or later.
SELECT asked.on_date, entry.*
FROM (
    SELECT DISTINCT profile_id, on_date FROM api_calls WHERE operation = 'unexpired_by_profile'
) AS asked
JOIN bonus_ledger AS entry
  ON entry.accounted_for_bs_profile_id = asked.profile_id AND entry.date_of_expire >= asked.on_date
