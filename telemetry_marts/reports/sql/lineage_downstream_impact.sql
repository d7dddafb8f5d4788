WITH RECURSIVE edges AS ${lineage_edges},
paths (origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT p.origin, target, p.hops + 1
    FROM paths p JOIN edges ON source = p.node
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.node = target
)
SELECT origin AS table_name,
       count(*) FILTER (hops = 1) AS direct_dependents,
       count(*) AS all_dependents,
       max(hops) AS max_hops
FROM paths
WHERE node <> origin
GROUP BY ALL
