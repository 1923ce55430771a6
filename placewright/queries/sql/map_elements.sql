SELECT region, 'node' AS element_type, node_id AS element_id, tags FROM map_nodes
UNION ALL SELECT region, 'way', way_id, tags FROM map_ways
UNION ALL SELECT region, 'relation', relation_id, tags FROM map_relations
