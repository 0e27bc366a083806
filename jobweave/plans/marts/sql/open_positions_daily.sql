WITH spans AS (
    SELECT position_id, job_family_group, make_timestamp(epoch_us(min(first_fetched_at)))::DATE AS first_day,
           make_timestamp(epoch_us(max(fetched_at)))::DATE AS last_day
    FROM positioned_postings
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS market_day FROM spans
)
SELECT job_family_group, market_day, count(*) FILTER (market_day BETWEEN first_day AND last_day) AS open_positions,
       count(*) FILTER (market_day = first_day) AS opened, count(*) FILTER (market_day = last_day) AS closed
FROM spans JOIN calendar ON true
GROUP BY ALL
