WITH RECURSIVE edges AS ${lineage_edges},
tables AS (
    SELECT name, greatest(max(duration_ms), 0) AS cost
    FROM (
        SELECT target AS name, duration_ms FROM ${statements_with_tables}
        WHERE error_message IS NULL AND target <> ''
        UNION ALL
        SELECT source, 0 FROM edges
    )
    GROUP BY name
),
reached (origin, name) AS (
    SELECT name, name FROM tables
    UNION
    SELECT origin, target FROM reached JOIN edges ON source = name
),
members AS (
    SELECT there.origin AS name, min(there.name) AS unit
    FROM reached there JOIN reached back ON back.origin = there.name AND back.name = there.origin
    GROUP BY there.origin
),
units AS (
    SELECT unit, sum(cost) AS cost FROM members JOIN tables USING (name) GROUP BY unit
),
steps AS (
    SELECT DISTINCT earlier.unit AS input, units.unit, units.cost
    FROM edges
    JOIN members earlier ON earlier.name = source
    JOIN members later ON later.name = target
    JOIN units ON units.unit = later.unit
    WHERE earlier.unit <> later.unit
),
paths (unit, hops, cost) AS (
    SELECT unit, 0, cost FROM units
    UNION ALL
    SELECT steps.unit, hops + 1, max(paths.cost + steps.cost)
    FROM paths JOIN steps ON input = paths.unit
    GROUP BY ALL
)
SELECT name AS table_name, unit AS unit_name, max(hops) AS wave, max(cost)::BIGINT AS ready_ms
FROM members JOIN paths USING (unit)
GROUP BY ALL
