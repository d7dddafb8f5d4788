WITH RECURSIVE edges AS ${lineage_edges},
links AS (
    SELECT source, target FROM edges UNION SELECT target, source FROM edges
),
smallest (node, label) USING KEY (node) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(changed.label)
    FROM smallest changed
    JOIN links ON source = changed.node
    JOIN recurring.smallest known ON known.node = target
    WHERE changed.label < known.label
    GROUP BY target
)
SELECT node AS table_name, label AS group_name, count(*) OVER (PARTITION BY label) AS group_size
FROM smallest
