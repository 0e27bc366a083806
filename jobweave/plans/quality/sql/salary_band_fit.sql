SELECT tier, job_family_group, count(*) AS postings, count(*) FILTER (salary_min < band_min) AS below_band,
       count(*) FILTER (salary_min BETWEEN band_min AND band_max) AS within_band,
       count(*) FILTER (salary_min > band_max) AS above_band, within_band / postings AS within_share
FROM standardize_postings JOIN tier_rules USING (tier)
WHERE salary_min IS NOT NULL
GROUP BY tier, job_family_group
