SELECT field, count(*) FILTER (stating > 1) AS comparable_positions,
       count(*) FILTER (stating > 1 AND versions = 1) AS agreeing_positions,
       agreeing_positions / nullif(comparable_positions, 0) AS agreement_rate,
       count(*) FILTER (stating = 0) AS silent_positions
FROM (SELECT unnest(['salary_min', 'salary_max', 'salary_type', 'tier', 'location', 'employment_type']) AS field)
LEFT JOIN (SELECT position_id, field, count(value) AS stating, count(DISTINCT value) AS versions
           FROM field_statements GROUP BY ALL) USING (field)
GROUP BY field
