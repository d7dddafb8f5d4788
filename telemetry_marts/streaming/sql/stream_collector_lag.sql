SELECT date_trunc('hour', time_received) AS hour_start, category,
       count(*) AS deliveries,
       count(*) FILTER (delay > 3600) AS late_deliveries,
       avg(delay) AS avg_delay_seconds,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(time_received) - epoch_us(time_generated)) / 1e6 AS delay
    FROM raw_diagnostics
)
GROUP BY ALL
