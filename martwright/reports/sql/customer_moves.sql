SELECT state AS from_state, onward.state AS to_state, count(*) AS moves,
       count(DISTINCT customer_unique_id) AS people,
       count(*) FILTER (city != onward.city) AS city_changes,
       avg(onward.start_date - start_date) AS avg_days_before_move
FROM (
    SELECT *, lead(v) OVER (
        PARTITION BY customer_unique_id ORDER BY start_date, zip_code_prefix, city, state
    ) AS onward
    FROM first_seen v
    WHERE start_date IS NOT NULL
)
WHERE onward.state IS NOT NULL
GROUP BY ALL
