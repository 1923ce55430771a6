SELECT view_id, (row_number() OVER (PARTITION BY view_id ORDER BY away, id))::INTEGER AS rank, id,
    away AS distance_m
FROM (SELECT view_id, id, min(distance_m) AS away FROM view_rows WHERE passes GROUP BY ALL)
QUALIFY rank <= 10
