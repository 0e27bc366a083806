SELECT position_id, field, sum(stating)::BIGINT AS stating_postings, count(*) AS distinct_values,
       string_agg(value, '|' ORDER BY if(field IN ('salary_min', 'salary_max'), length(value), 0), value) AS value_list
FROM (SELECT *, count(*) AS stating FROM field_statements WHERE value IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING distinct_values > 1
