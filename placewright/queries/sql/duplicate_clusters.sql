WITH RECURSIVE links AS (
    SELECT DISTINCT a.build_no, a.id AS near, b.id AS next
    FROM published_points AS a
    JOIN published_points AS b
        ON a.build_no = b.build_no AND a.name_key = b.name_key
        AND a.categories.primary = b.categories.primary
    WHERE a.name_key != '' AND 6371000 * sqrt(
        (radians(a.lon - b.lon) * cos(radians((a.lat + b.lat) / 2))) ** 2 + radians(a.lat - b.lat) ** 2
    ) <= 100
), connected AS (
    SELECT build_no, id, id AS near FROM published_places
    UNION
    SELECT build_no, id, next FROM connected JOIN links USING (build_no, near)
)
SELECT build_no, id, min(near) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
