-- A copy into another layout changes nothing.
SELECT * FROM bonus_ledger
