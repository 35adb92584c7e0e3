-- The entries of 1,000 to 5,000 points.
SELECT id, amount FROM bonus_ledger WHERE amount BETWEEN 1000 AND 5000
