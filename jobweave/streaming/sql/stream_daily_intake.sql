SELECT make_timestamp(epoch_us(fetched_at))::DATE AS fetch_day,
       if(contains(reasons, 'unknown_platform'), 'unlisted', r.source_platform) AS source_platform,
       count(*) AS records, count(*) FILTER (reasons != '') AS invalid_records,
       count(*) FILTER ((salary_text).$clean IS NULL) AS blank_salaries
FROM (SELECT DISTINCT * FROM judged_rows) r
GROUP BY ALL
