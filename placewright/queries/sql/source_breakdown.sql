SELECT
    addresses[1].country AS country,
    sources[1].dataset AS dataset,
    count(*) AS n_places,
    100 * n_places / sum(n_places) OVER (PARTITION BY country) AS percent
FROM provider_places
GROUP BY country, dataset
