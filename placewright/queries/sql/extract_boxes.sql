WITH RECURSIVE boxes(box, west, east) AS (
    VALUES ('west', -180, -100), ('central', -100, -85), ('east', -85, -65)
), within AS (
    SELECT box, region, 'node' AS type, node_id AS ref
    FROM map_nodes JOIN boxes ON lon BETWEEN west AND east AND lat BETWEEN 15 AND 72
), upward AS (
    SELECT * FROM within
    UNION
    SELECT box, region, element_type, element_id FROM upward JOIN map_links USING (region, type, ref)
), vertices AS (
    SELECT u.box, u.region, l.type, l.ref
    FROM upward AS u
    JOIN map_links AS l ON (l.region, l.element_type, l.element_id) = (u.region, u.type, u.ref)
    JOIN map_nodes AS n ON n.region = l.region AND n.node_id = l.ref
    WHERE u.type = 'way'
    EXCEPT
    SELECT * FROM within
)
SELECT box, region, type AS element_type, ref AS element_id, if(type = 'node', true, NULL) AS inside
FROM upward
UNION ALL
SELECT *, false FROM vertices
