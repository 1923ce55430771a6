WITH RECURSIVE reached(region, root, type, ref, steps) USING KEY (region, root, type, ref) AS (
    SELECT region, element_id, type, ref, 1 FROM map_links WHERE element_type = 'relation'
    UNION ALL
    SELECT r.region, r.root, l.type, l.ref, r.steps + 1
    FROM reached AS r
    JOIN map_links AS l ON l.region = r.region AND l.element_id = r.ref
    ANTI JOIN recurring.reached AS known
        ON known.region = r.region AND known.root = r.root AND known.type = l.type AND known.ref = l.ref
    WHERE r.type = 'relation' AND l.element_type = 'relation'
)
SELECT
    m.region,
    relation_id,
    count(*) FILTER (type = 'node') AS n_nodes,
    count(*) FILTER (type = 'way') AS n_ways,
    count(*) FILTER (type = 'relation') AS n_relations,
    coalesce(max(steps), 0) AS depth,
    count(*) FILTER (type = 'relation' AND ref = relation_id) > 0 AS in_cycle
FROM map_relations AS m
LEFT JOIN reached AS r ON r.region = m.region AND r.root = m.relation_id
GROUP BY m.region, relation_id
