WITH texts AS (
    SELECT record_id, salary_text,
           regexp_replace(salary_text, '[ ,]', '', 'g') AS pay, regexp_replace(description_text, '[ ,]', '', 'g') AS body
    FROM normalize_posting_text
), searches AS (
    SELECT record_id, 1 AS priority, 'annual' AS source, '年収' AS period, pay AS searched FROM texts
    UNION ALL SELECT record_id, 2, 'monthly', '月給', pay FROM texts
    UNION ALL SELECT record_id, 3, 'yen', '^', pay || '円' FROM texts WHERE regexp_full_match(pay, '[0-9]{1,9}')
    UNION ALL SELECT record_id, 4, 'description', '年収', body FROM texts
), quotes AS (
    SELECT record_id, priority, source,
           regexp_extract(searched, period || '(\d{1,9}(\.\d+)?(万円|万|円)([〜~]\d{1,9}(\.\d+)?(万円|万|円))?)', 1) AS quote
    FROM searches
), amounts AS (
    SELECT record_id, source,
           [round_even((rtrim(amount, '万円')::DECIMAL(24, 12) * if(source = 'monthly', 12, 1)::DECIMAL(2, 0)
                        * if(contains(amount, '万'), 1, 0.0001)::DECIMAL(5, 4)), 0)::BIGINT
            FOR amount IN string_split_regex(quote, '[〜~]')] AS man_yen
    FROM quotes
    WHERE quote != ''
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY priority) = 1
)
SELECT record_id,
       coalesce(source, 'none') AS salary_source,
       if(man_yen[1] > man_yen[2], NULL, man_yen[1]) AS salary_min,
       if(man_yen[1] > man_yen[2], NULL, man_yen[2]) AS salary_max,
       salary_source = 'monthly' AS is_salary_estimated,
       CASE WHEN contains(salary_text, '年俸制') THEN '年俸制'
            WHEN contains(salary_text, '月給') THEN if(contains(salary_text, '+賞与'), '月給+賞与制', '月給制') END AS salary_type
FROM texts LEFT JOIN amounts USING (record_id)
