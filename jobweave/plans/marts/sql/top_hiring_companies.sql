SELECT job_family_group, row_number() OVER (family ORDER BY positions DESC, company_key)::INTEGER AS company_rank,
       company_key, positions, postings, postings / positions AS postings_per_position,
       positions / sum(positions) OVER family AS family_share
FROM (SELECT job_family_group, company_key, count(DISTINCT position_id) AS positions, count(*) AS postings
      FROM positioned_postings GROUP BY ALL)
WINDOW family AS (PARTITION BY job_family_group)
QUALIFY company_rank <= 10
