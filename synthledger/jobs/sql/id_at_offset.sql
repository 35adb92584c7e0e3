-- The id at the start of each tenth of the ledger in id order.
SELECT tenth::INT AS tenth, row_offset, id
FROM range(10) AS tenths (tenth)
JOIN (SELECT id, row_number() OVER (ORDER BY id NULLS LAST) - 1 AS row_offset FROM bonus_ledger)
  ON row_offset = tenth * (SELECT count(*) FROM bonus_ledger) // 10
