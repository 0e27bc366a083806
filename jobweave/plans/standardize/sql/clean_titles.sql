WITH pieces AS (
    SELECT record_id, title, string_split(regexp_replace(title, '【[^】]*】', ' ', 'g'), '◆') AS parts
    FROM normalize_posting_text
)
SELECT record_id,
       regexp_replace(parts[1], '\([^()]*\)', ' ', 'g').$clean AS title_core,
       list_aggregate(
           [(piece).$clean FOR piece IN regexp_extract_all(title, '【([^】]*)】', 1) || parts[2:]
                                        || regexp_extract_all(parts[1], '\(([^()]*)\)', 1)],
           'string_agg', '|') AS tags
FROM pieces
