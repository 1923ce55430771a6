WITH tagged AS (
    SELECT region, element_type, element_id FROM map_elements WHERE list_count(map_values(tags)) > 0
), located AS (
    SELECT * FROM map_nodes WHERE isfinite(lon) AND isfinite(lat)
), paths AS (
    SELECT
        w.region,
        w.way_id,
        w.version,
        w.edited_at,
        list(lon ORDER BY n) AS lons,
        list(lat ORDER BY n) AS lats,
        count(*) >= 4 AND arg_min(ref, n) = arg_max(ref, n) AS closed
    FROM map_ways AS w
    JOIN unnest(refs) WITH ORDINALITY AS listed(ref, n) ON true
    LEFT JOIN located AS l ON l.region = w.region AND l.node_id = ref
    WHERE (n = 1 OR ref != refs[n - 1]) AND (w.region, 'way', way_id) IN (SELECT * FROM tagged)
    GROUP BY 1, 2, 3, 4
    HAVING count(*) >= 2 AND count(lon) = count(*)
), shapes AS (
    SELECT region, 'osm:node/' || node_id AS id, 'Point' AS geometry_type, version, edited_at,
        [lon] AS lons, [lat] AS lats
    FROM located
    WHERE (region, 'node', node_id) IN (SELECT * FROM tagged)
    UNION ALL
    SELECT region, 'osm:way/' || way_id, 'LineString', version, edited_at, lons, lats FROM paths
    UNION ALL
    SELECT region, 'osm:way/' || way_id, 'Polygon', version, edited_at, lons, lats FROM paths WHERE closed
)
SELECT region, id, geometry_type, version, floor(epoch(edited_at))::BIGINT AS edited, lons, lats
FROM shapes
