-- The rows of the newest build and of the provider, each with its country and category.
SELECT true AS own, nullif(split_part(country_code, '-', 1), '') AS country, categories.primary AS category
FROM published_places
LEFT JOIN map_regions USING (region)
WHERE build_no = 2
UNION ALL
SELECT false, addresses[1].country, categories.primary FROM provider_places
