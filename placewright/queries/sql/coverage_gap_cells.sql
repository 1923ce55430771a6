SELECT
    floor(lon * 100)::BIGINT AS cell_x,
    floor(lat * 100)::BIGINT AS cell_y,
    count(DISTINCT id) FILTER (own) AS own_places,
    count(*) FILTER (NOT own) AS provider_places,
    provider_places - own_places AS gap
FROM (
    SELECT true AS own, id, lon, lat FROM published_points WHERE build_no = 2
    UNION ALL
    SELECT false, id, lon, lat FROM provider_points
)
GROUP BY cell_x, cell_y
HAVING gap > 0
