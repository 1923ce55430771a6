-- The distinct elements (type, ref) that each way and relation refers to.
SELECT region, 'way' AS element_type, way_id AS element_id, 'node' AS type, unnest(refs) AS ref
FROM map_ways
UNION
SELECT region, 'relation', relation_id, member.type, member.ref
FROM map_relations, unnest(members) AS listed(member)
