-- Swapped names, and an e-mail address from those and the old department name.
SELECT employees.* REPLACE (
           last_name AS first_name,
           first_name AS last_name,
           lower(last_name || '.' || first_name || '@' || department_name || '.example.com')
               AS email,
           departments.name AS department_name
       )
FROM employees
LEFT JOIN departments ON departments.id = employees.department_id
