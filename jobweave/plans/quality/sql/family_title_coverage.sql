WITH cells AS (
    SELECT coalesce(job_family_group, '') AS job_family_group, coalesce(title, '') AS title FROM advert_manifest
)
SELECT job_family_group, count(*) AS adverts, count(DISTINCT title) AS titles,
       count(DISTINCT r.job_title) AS taxonomy_titles,
       (SELECT count(*) FROM title_rules t WHERE t.job_family_group = c.job_family_group)
           - count(DISTINCT r.job_title) AS unused_titles,
       count(DISTINCT title) < 3 AS is_thin
FROM cells c
LEFT JOIN (SELECT job_family_group, job_title AS title, job_title FROM title_rules) r USING (job_family_group, title)
GROUP BY c.job_family_group
