SELECT posting_id, first(salary_min ORDER BY fetched_at, record_id) AS first_salary,
       last(salary_min ORDER BY fetched_at, record_id) AS last_salary, max(fetched_at) AS last_fetched_at,
       if(last_salary > first_salary, 'raised', 'lowered') AS direction
FROM valid_records JOIN parse_salaries USING (record_id)
WHERE salary_min IS NOT NULL
GROUP BY posting_id
HAVING first_salary != last_salary
