-- with listings_as_records as distinct_records
SELECT case_id, len(string_split(case_id, '_'))::INTEGER AS cases_counted, count(*) AS listings,
       count(DISTINCT company_key) AS companies, count(DISTINCT source_platform) AS platform_count,
       count(DISTINCT nullif(tier, 'unknown')) AS tiers, count(DISTINCT salary_type) AS salary_types,
       count(DISTINCT salary_min || '-' || salary_max) AS salary_ranges,
       CASE WHEN listings = 1 THEN 'single' WHEN companies > 1 THEN 'negative_control' WHEN tiers > 1 THEN 'blended_tier'
            WHEN salary_ranges > 1 OR salary_types > 1 THEN 'coverage_gap_and_comp_structure'
            ELSE 'exact_match_repost' END AS case_type
FROM standardized_listings
WHERE case_id IS NOT NULL
GROUP BY case_id
