-- The entries dated from seven days before 2024-07-01 on.
SELECT id, amount, registrar_type_id FROM bonus_ledger WHERE date >= TIMESTAMP '2024-06-24'
