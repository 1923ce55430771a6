SELECT *
FROM (SELECT build_no, region, count(*) AS n_rows FROM published_places GROUP BY ALL)
LEFT JOIN (
    SELECT build_no, region, min(lon) AS xmin, max(lon) AS xmax, min(lat) AS ymin, max(lat) AS ymax
    FROM published_points
    GROUP BY ALL
) USING (build_no, region)
