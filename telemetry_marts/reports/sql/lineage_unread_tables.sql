WITH RECURSIVE statements AS (
    SELECT *, start_time >= TIMESTAMPTZ '2024-01-04 00:00:00+00' AS recent
    FROM ${statements_with_tables}
    WHERE error_message IS NULL
),
needed (name) AS (
    SELECT unnest(sources) FROM statements
    WHERE recent AND (
        statement_type = 'SELECT' OR target = '' AND regexp_matches(lower(query_text), '\bselect\b')
    )
    UNION
    SELECT unnest(sources) FROM statements JOIN needed ON target = name
)
SELECT target AS table_name,
       count(*) AS writing_queries,
       sum(duration_ms)::BIGINT AS total_ms,
       max(start_time) AS last_written_at
FROM statements
WHERE recent AND target <> '' AND target NOT IN (SELECT name FROM needed)
GROUP BY ALL
