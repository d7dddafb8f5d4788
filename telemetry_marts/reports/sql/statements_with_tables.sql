SELECT *,
       list_distinct(regexp_extract_all(
           lower(query_text), '\b(?:from|join|using)\s+([a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+)', 1
       )) AS sources,
       regexp_extract(lower(query_text), '\binto\s+([a-z0-9_]+\.[a-z0-9_]+\.[a-z0-9_]+)', 1) AS target
FROM (SELECT DISTINCT * FROM raw_query_history)
