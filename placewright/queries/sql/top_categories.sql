SELECT
    build_no,
    region,
    (row_number() OVER (PARTITION BY build_no, region ORDER BY count(*) DESC, category))::INTEGER AS rank,
    category,
    count(*) AS n_places
FROM (SELECT build_no, unnest([region, NULL]) AS region, categories.primary AS category FROM published_places)
WHERE category IS NOT NULL
GROUP BY build_no, region, category
QUALIFY rank <= 50
