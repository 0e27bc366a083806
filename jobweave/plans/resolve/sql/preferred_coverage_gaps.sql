WITH itemized AS (
    SELECT posting_id, position_id,
           list_distinct([nullif(trim(item, ' '), '') FOR item IN string_split(coalesce(preferred, ''), '、')]) AS items
    FROM positioned_postings JOIN split_field_labels USING (record_id)
), pooled AS (
    SELECT position_id, list_sort(list_distinct(flatten(list(items)))) AS pool FROM itemized GROUP BY ALL
)
SELECT posting_id, position_id, len(items) AS item_count, len(pool) AS position_item_count,
       list_aggregate([item FOR item IN pool IF NOT list_contains(items, item)], 'string_agg', '、') AS missing_items,
       missing_items IS NOT NULL AS has_gap
FROM itemized JOIN pooled USING (position_id)
