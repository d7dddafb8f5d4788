WITH RECURSIVE edges AS ${lineage_edges},
reached (origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT newest.origin, target, newest.hops + 1
    FROM reached newest
    JOIN edges ON source = newest.node
    ANTI JOIN recurring.reached known ON known.origin = newest.origin AND known.node = target
)
SELECT origin AS table_name, hops AS cycle_length FROM reached WHERE node = origin
