SELECT job_family_group, tier, count(*) AS positions, min(salary_min) AS min_salary,
       quantile_cont(salary_min, 0.25) AS p25_salary, quantile_cont(salary_min, 0.5) AS median_salary,
       quantile_cont(salary_min, 0.75) AS p75_salary, max(salary_min) AS max_salary, avg(salary_min) AS avg_salary,
       rank() OVER (PARTITION BY tier ORDER BY median_salary DESC)::INTEGER AS rank_in_tier
FROM position_records
WHERE salary_min IS NOT NULL
GROUP BY job_family_group, tier
