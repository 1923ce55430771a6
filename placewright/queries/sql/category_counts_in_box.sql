SELECT categories.primary AS category, count(*) AS n_places
FROM provider_places
WHERE addresses[1].country = 'DE' AND NOT isnan(bbox.xmin) AND NOT isnan(bbox.ymin)
    AND bbox.xmin >= 5.86 AND bbox.ymin >= 47.27 AND bbox.xmax <= 15.04 AND bbox.ymax <= 55.06
GROUP BY ALL
