SELECT *,
       regexp_replace(query_text, '''([^'']|'''')*''', '?', 'g') AS unquoted,
       translate(unquoted, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS lowered,
       regexp_replace(lowered, '\b[0-9]+(\.[0-9]+)?\b', '?', 'g') AS unnumbered,
       trim(regexp_replace(unnumbered, '[[:space:]]+', ' ', 'g'), ' ') AS spaced,
       regexp_replace(spaced, '\?( *, *\?)+', '?', 'g') AS shape
FROM (SELECT DISTINCT * FROM raw_query_history)
WHERE query_text IS NOT NULL
