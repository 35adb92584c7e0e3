-- An e-mail address from the names and the new department name, and then the names swapped.
SELECT employees.* REPLACE (
           last_name AS first_name,
           first_name AS last_name,
           lower(first_name || '.' || last_name || '@' || departments.name || '.example.com')
               AS email,
           departments.name AS department_name
       ),
       3 AS batches_applied
FROM employees
LEFT JOIN departments ON departments.id = employees.department_id
