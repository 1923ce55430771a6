SELECT
    country,
    category,
    count(*) FILTER (own) AS own_places,
    count(*) FILTER (NOT own) AS provider_places,
    own_places - provider_places AS delta
FROM coverage_rows
GROUP BY country, category
