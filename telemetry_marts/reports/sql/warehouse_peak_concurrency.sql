WITH statements AS (
    SELECT DISTINCT * FROM raw_query_history
),
days AS (
    SELECT TIMESTAMPTZ '2024-01-04 00:00:00+00' + to_days(unnest(range(30))::INTEGER) AS day
),
changes AS (
    SELECT warehouse_id, day,
           unnest([greatest(start_time, day), least(end_time, day + INTERVAL 1 DAY)]) AS instant,
           unnest([1, -1]) AS change
    FROM statements JOIN days ON start_time < day + INTERVAL 1 DAY AND end_time > day
    WHERE warehouse_id IS NOT NULL AND end_time > start_time
),
levels AS (
    SELECT warehouse_id, day, instant, count(*) FILTER (change = 1) AS started,
           sum(sum(change)) OVER in_order AS active, lead(instant) OVER in_order AS next_instant
    FROM changes
    GROUP BY warehouse_id, day, instant
    WINDOW in_order AS (PARTITION BY warehouse_id, day ORDER BY instant)
)
SELECT warehouse_id, day::DATE AS usage_date,
       sum(started)::BIGINT AS active_queries,
       max(active)::BIGINT AS peak_concurrency,
       first(instant ORDER BY active DESC, instant) AS peak_at,
       sum(epoch_us(next_instant) - epoch_us(instant)) FILTER (active > 0) / 1e6 AS busy_seconds
FROM levels
GROUP BY ALL
