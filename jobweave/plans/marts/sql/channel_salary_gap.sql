WITH gaps AS (
    SELECT position_id, job_family_group,
           max(salary_max) FILTER (channel = 'agency') - max(salary_max) FILTER (channel != 'agency') AS gap
    FROM positioned_postings
    WHERE NOT is_salary_estimated
    GROUP BY ALL
)
SELECT job_family_group, count(*) AS positions, count(*) FILTER (gap > 0) AS agency_higher,
       count(*) FILTER (gap = 0) AS same_salary, count(*) FILTER (gap < 0) AS agency_lower, avg(gap) AS avg_gap
FROM gaps
WHERE gap IS NOT NULL
GROUP BY ALL
