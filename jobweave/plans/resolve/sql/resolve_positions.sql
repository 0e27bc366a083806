WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([posting_id_a, posting_id_b]) AS here, unnest([posting_id_b, posting_id_a]) AS there
    FROM compared_pairs
    WHERE shared * 5 >= either * 3
), reachable(posting_id, reached) AS (
    SELECT posting_id, posting_id FROM standardize_postings
    UNION
    SELECT posting_id, there FROM reachable JOIN links ON here = reached
)
SELECT posting_id, min(reached) AS position_id, count(*) OVER (PARTITION BY min(reached)) AS postings
FROM reachable
GROUP BY posting_id
