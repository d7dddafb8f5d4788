WITH periods AS (
    SELECT shape, start_time >= TIMESTAMPTZ '2024-01-27 00:00:00+00' AS recent, count(*) AS n,
           avg(ln(duration_ms + 1)) AS mean, var_samp(ln(duration_ms + 1)) AS variance
    FROM ${statements_with_shapes}
    WHERE error_message IS NULL AND duration_ms >= 0
      AND start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00'
      AND start_time < TIMESTAMPTZ '2024-02-03 00:00:00+00'
    GROUP BY ALL
    HAVING n >= 3
)
SELECT shape, e.n AS earlier_queries, r.n AS recent_queries,
       exp(e.mean) - 1 AS earlier_typical_ms, exp(r.mean) - 1 AS recent_typical_ms,
       exp(r.mean - e.mean) AS slowdown,
       slowdown >= 1.5 AND r.mean - e.mean >= 3 * sqrt(r.variance / r.n + e.variance / e.n)
           AS regressed
FROM periods e JOIN periods r USING (shape)
WHERE r.recent AND NOT e.recent
