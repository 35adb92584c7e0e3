-- The 100 largest single entries of the reporting period.
SELECT row_number() OVER (ORDER BY amount DESC, id, registrar_type_id, registrar_id, date)::INT
           AS position,
       id, amount, registrar_type_id, registrar_id, date
FROM bonus_ledger
WHERE date BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-05-31'
QUALIFY position <= 100
