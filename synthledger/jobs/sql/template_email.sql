-- Three text columns derived from each employee's other columns.
SELECT id,
       lower(first_name || '.' || last_name || '@example.com') AS email,
       id || '-' || last_name || '/' || department_id AS badge,
       first_name AS short_name
FROM employees
