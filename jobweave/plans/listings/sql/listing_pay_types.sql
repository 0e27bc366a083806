SELECT listing_id,
       CASE WHEN contains(note, '年俸制') THEN '年俸制'
            WHEN contains(note, '月給') THEN if(contains(note, '+賞与'), '月給+賞与制', '月給制') END AS salary_type,
       try_cast(regexp_extract(note, '(固定残業|みなし残業)(\d{1,3})(h|時間)', 2) AS INTEGER) AS overtime_hours,
       if(contains(note, '賞与'), try_cast(regexp_extract(note, '(\d+(\.\d+)?)(ヶ月|か月)', 1) AS DOUBLE), NULL) AS bonus_months
FROM (SELECT listing_id, (salary_type).$clean AS note FROM collected_listings)
