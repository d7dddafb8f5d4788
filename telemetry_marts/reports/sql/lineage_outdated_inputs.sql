WITH RECURSIVE edges AS ${lineage_edges},
paths (origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.origin, target, p.hops + 1
    FROM paths p JOIN edges ON source = p.node
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.node = target
),
outdated AS (
    SELECT lower(catalog_name || '.' || schema_name || '.' || table_name) AS name
    FROM raw_tables
    WHERE table_type = 'BASE TABLE' AND last_altered_at < TIMESTAMPTZ '2024-01-27 00:00:00+00'
)
SELECT node AS table_name, origin AS outdated_input, hops
FROM paths
WHERE origin IN (SELECT name FROM outdated) AND node NOT IN (SELECT name FROM outdated)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY hops, origin) = 1
