-- The employees with their department's current name, or else the old one.
SELECT employees.* REPLACE (coalesce(departments.name, department_name) AS department_name)
FROM employees
LEFT JOIN departments ON departments.id = employees.department_id
