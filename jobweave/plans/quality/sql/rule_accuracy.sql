WITH compared AS (
    SELECT unnest(['job_family_group', 'tier']) AS attribute,
           unnest([family_label, if(tier_label = 'null', 'unknown', tier_label)]) AS label_value,
           unnest([job_family_group, tier]) AS rule_value
    FROM labelled_postings
)
SELECT *, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY attribute, label_value) AS label_share,
       label_value = rule_value AS is_correct
FROM compared
WHERE label_value IS NOT NULL
GROUP BY attribute, label_value, rule_value
