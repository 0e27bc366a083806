WITH amounts AS (
    SELECT role_id, salary_min AS a, salary_max AS b,
           round_even(salary_min / 12, 0)::BIGINT AS c, round_even(salary_max / 12, 0)::BIGINT AS d
    FROM role_specs
)
SELECT role_id, unnest(['年俸制', '月給+賞与制', '月給制']) AS salary_type,
       unnest([concat('年収', a, '万〜', b, '万円（年俸制）'),
               concat('月給', c, '万〜', d, '万円+賞与年2回（予定年収', a, '万〜', b, '万円）'),
               concat('月給', c, '万円（賞与なし）')]) AS salary_text
FROM amounts
WHERE a IS NOT NULL AND b IS NOT NULL
UNION ALL
SELECT role_id, '', '' FROM amounts WHERE a IS NULL OR b IS NULL
