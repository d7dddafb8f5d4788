WITH mentions AS (
    SELECT unnest(regexp_extract_all(
               lower(query_text), '\b(?:from|join|using)\s+([a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+)', 1
           )) AS source,
           regexp_extract(lower(query_text), '\binto\s+([a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+)', 1)
               AS target
    FROM raw_query_history
    WHERE error_message IS NULL
)
SELECT DISTINCT source, target FROM mentions WHERE target <> '' AND target <> source
