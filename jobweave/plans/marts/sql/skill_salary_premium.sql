WITH stated AS (
    SELECT record_id, salary_min, avg(salary_min) OVER (PARTITION BY job_family_group, tier) AS usual
    FROM standardize_postings
    WHERE salary_min IS NOT NULL AND NOT is_salary_estimated
)
SELECT skill, count(*) AS postings, avg(salary_min) AS avg_salary, avg(usual) AS avg_usual_salary,
       avg_salary / nullif(avg_usual_salary, 0) AS premium_ratio
FROM stated JOIN extract_skills USING (record_id)
GROUP BY skill
