WITH lookback AS (
    SELECT epoch_us(TIMESTAMP '2024-01-04') AS opens, epoch_us(TIMESTAMP '2024-02-03') AS clock
),
statements AS (
    SELECT DISTINCT query_id, id, auto_stop_mins, opens, clock, epoch_us(start_time) AS since,
           CASE WHEN end_time IS NOT NULL THEN epoch_us(end_time)
                WHEN error_message IS NULL AND epoch_us(start_time) >= clock - 48 * 3600000000
                THEN clock END AS ended
    FROM raw_query_history JOIN raw_warehouses ON warehouse_id = id, lookback
    WHERE epoch_us(start_time) < clock
),
spans AS (
    SELECT id, 'busy' AS kind, opens, since, least(ended, clock) AS until
    FROM statements WHERE since < ended
    UNION ALL
    SELECT id, 'up', opens, since, least(ended + auto_stop_mins * 60000000, clock)
    FROM statements WHERE since < ended AND auto_stop_mins > 0
),
additions AS (
    SELECT *, max(until) OVER earlier AS covered,
           greatest(until - greatest(since, covered, opens), 0) / 3600e6 AS hours
    FROM spans
    WINDOW earlier AS (
        PARTITION BY id, kind ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
lost AS (
    SELECT id, count(*) AS endless FROM statements WHERE ended IS NULL AND since >= opens GROUP BY id
)
SELECT id AS warehouse_id, name, auto_stop_mins,
       CASE WHEN auto_stop_mins IS NOT NULL
            THEN count(*) FILTER (kind = 'up' AND since >= opens AND (since <= covered) IS NOT TRUE)
       END AS cold_starts,
       coalesce(sum(hours) FILTER (kind = 'busy'), 0) AS busy_hours,
       CASE WHEN auto_stop_mins > 0 THEN coalesce(sum(hours) FILTER (kind = 'up'), 0)
            WHEN auto_stop_mins <= 0 THEN 720 END - busy_hours AS idle_hours,
       idle_hours / nullif(busy_hours + idle_hours, 0) AS idle_share,
       coalesce(endless, 0) AS queries_without_end
FROM raw_warehouses LEFT JOIN additions USING (id) LEFT JOIN lost USING (id)
GROUP BY id, name, auto_stop_mins, endless
