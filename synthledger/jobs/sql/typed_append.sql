-- The business columns with empty optional text as null and times in whole seconds.
SELECT * EXCLUDE (created_at, ingested_at) REPLACE (
           nullif(registrar_type_id, '') AS registrar_type_id,
           nullif(registrar_id, '') AS registrar_id,
           nullif(first_name, '') AS first_name,
           nullif(first_name_latin, '') AS first_name_latin,
           nullif(last_name, '') AS last_name,
           nullif(last_name_latin, '') AS last_name_latin,
           nullif(bs_bonus_ticket_id, '') AS bs_bonus_ticket_id,
           nullif(car_type_id, '') AS car_type_id,
           nullif(carrier_id, '') AS carrier_id,
           nullif(bs_train_number_id, '') AS bs_train_number_id,
           nullif(bs_tourism_train_id, '') AS bs_tourism_train_id,
           nullif(ticket_number, '') AS ticket_number,
           nullif(bs_partner_bonus_type_id, '') AS bs_partner_bonus_type_id,
           nullif(amount_calculation, '') AS amount_calculation,
           nullif(operation_doc_type_id, '') AS operation_doc_type_id,
           date_trunc('second', date) AS date,
           date_trunc('second', date_to_cancelled) AS date_to_cancelled
       )
FROM bonus_ledger
