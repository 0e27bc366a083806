WITH parts AS (
    SELECT listing_id, url_id_prefix AS prefix, nullif(trim(split_part((posting_id).$clean, '/', 1), ' '), '') AS stated,
           regexp_extract((url).$clean, '^https?://[^/?#]*([^?#]*)\??([^#]*)', ['path', 'query']) AS address,
           [pair[3:] FOR pair IN string_split(address['query'], '&') IF starts_with(pair, 'j=') AND pair != 'j='][1] AS parameter,
           [piece FOR piece IN string_split(address['path'], '/') IF piece != ''][-1] AS segment
    FROM collected_listings JOIN listing_platforms USING (listing_id) LEFT JOIN platforms USING (source_platform)
)
SELECT listing_id,
       coalesce(parameter, nullif(if(starts_with(segment, prefix), segment[length(prefix) + 1:], segment), '')) AS url_id,
       CASE WHEN stated IS NULL THEN 'missing'
            WHEN regexp_full_match(stated, '\d(\.\d+)?E\+\d+') THEN 'scientific'
            WHEN regexp_full_match(url_id, '0+' || regexp_escape(stated)) THEN 'lost_zeros'
            ELSE 'none' END AS damage,
       if(damage = 'none', stated, url_id) AS source_posting_id
FROM parts
