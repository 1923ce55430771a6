SELECT
    if(grouping(country) = 1, 'world', 'country') AS scope,
    country,
    count(*) FILTER (own) AS own_places,
    count(*) FILTER (NOT own) AS provider_places,
    count(DISTINCT category) FILTER (own) AS own_categories,
    count(DISTINCT category) FILTER (NOT own) AS provider_categories,
    own_categories + provider_categories - count(DISTINCT category) AS shared_categories,
    count(*) FILTER (own AND category IS NULL) AS own_uncategorised,
    count(*) FILTER (NOT own AND category IS NULL) AS provider_uncategorised,
    provider_places / nullif(own_places, 0) AS ratio
FROM coverage_rows
GROUP BY ROLLUP (country)
