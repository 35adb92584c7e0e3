-- The employees with their department's current name, or null.
SELECT employees.* REPLACE (departments.name AS department_name)
FROM employees
LEFT JOIN departments ON departments.id = employees.department_id
