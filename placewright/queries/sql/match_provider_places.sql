WITH pairs AS (
    SELECT
        v.id,
        p.id AS place,
        6371000 * sqrt((radians(p.lon - v.lon) * cos(radians(v.lat))) ** 2 + radians(p.lat - v.lat) ** 2)
            AS away
    FROM provider_points AS v
    JOIN published_points AS p USING (name_key)
    WHERE build_no = 2 AND name_key != '' AND away <= 100
)
SELECT
    id AS provider_id,
    first(place ORDER BY away, place) AS place_id,
    min(away) AS distance_m,
    count(DISTINCT place) AS n_candidates
FROM provider_places
LEFT JOIN pairs USING (id)
GROUP BY id
