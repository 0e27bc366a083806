SELECT job_family_group, tier, coalesce(r.location, 'unknown') AS location, count(*) AS positions,
       sum(postings)::BIGINT AS postings, count(DISTINCT company_key) AS companies,
       count(salary_min) AS positions_with_salary, avg(salary_min) AS avg_salary_min
FROM position_records r
GROUP BY ALL
