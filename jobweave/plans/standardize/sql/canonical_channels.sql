SELECT record_id,
       CASE coalesce((via).$ascii_lower, '(direct)') WHEN '(direct)' THEN 'direct' WHEN '(自社)' THEN 'company'
            ELSE 'agency' END AS channel,
       if(channel = 'agency' AND via NOT IN ('エージェント経由', '(エージェント)'), via, NULL) AS agency_name
FROM (SELECT record_id, (agency).$clean AS via FROM distinct_records)
