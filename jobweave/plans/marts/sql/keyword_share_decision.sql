SELECT coalesce(job_family_group, 'all') AS segment, count(*) AS postings, count(skill) AS mentioning,
       mentioning / nullif(postings, 0) AS share, coalesce(share >= 0.4, false) AS meets_threshold
FROM standardize_postings LEFT JOIN (SELECT * FROM extract_skills WHERE skill = 'Snowflake') USING (record_id)
GROUP BY ROLLUP (job_family_group)
