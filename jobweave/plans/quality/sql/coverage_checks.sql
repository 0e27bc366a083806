WITH cells AS (
    SELECT coalesce(COLUMNS(*), '') FROM advert_manifest
), checks(check_name, observed, threshold, is_upper_bound) AS (
    SELECT 'row_count', count(*)::DOUBLE, 1::DOUBLE, false FROM cells
    UNION ALL SELECT 'distinct_companies', count(DISTINCT company), 20, false FROM cells
    UNION ALL SELECT 'top_company_share', coalesce(max(n) / sum(n), 0), 0.15, true
              FROM (SELECT count(*) AS n FROM cells GROUP BY company)
    UNION ALL SELECT 'missing_families', count(*), 0, true
              FROM (SELECT job_family_group FROM title_rules EXCEPT SELECT job_family_group FROM cells)
    UNION ALL SELECT 'missing_platforms', count(*), 0, true
              FROM (SELECT source_platform FROM platforms EXCEPT SELECT source_platform FROM cells)
    UNION ALL SELECT 'missing_tiers', count(*), 0, true FROM (SELECT tier FROM tier_rules EXCEPT SELECT tier FROM cells)
    UNION ALL SELECT 'missing_salary_types', count(*), 0, true
              FROM (SELECT unnest(['年俸制', '月給+賞与制', '月給制']) EXCEPT SELECT salary_type FROM cells)
    UNION ALL SELECT 'thin_families', count(*), 0, true
              FROM (SELECT 1 FROM cells GROUP BY job_family_group HAVING count(DISTINCT title) < 3)
    UNION ALL SELECT 'tier_exceptions', count(*), 1, false FROM cells WHERE tier IN ('null', 'unknown')
    UNION ALL SELECT 'tier_blended', count(*), 5, false FROM cells WHERE tier_blended = 'True'
    UNION ALL SELECT 'negative_controls', count(*), 10, false FROM cells WHERE is_negative_control = 'True'
)
SELECT check_name, observed, threshold, if(is_upper_bound, observed <= threshold, observed >= threshold) AS passed
FROM checks
