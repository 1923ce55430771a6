WITH comparable AS (
    SELECT * REPLACE (
        list_sort(map_entries(tags)) AS tags,
        (names IS NULL, names.primary, list_sort(map_entries(names.common)), names.rules) AS names,
        (
            brand IS NULL, brand.names IS NULL, brand.wikidata, brand.names.primary,
            list_sort(map_entries(brand.names.common)), brand.names.rules
        ) AS brand
    )
    FROM published_places
), copies AS (
    SELECT * EXCLUDE (build_no), count(*) FILTER (build_no = 1) AS m, count(*) FILTER (build_no = 2) AS n
    FROM comparable
    GROUP BY ALL
)
SELECT
    region,
    id,
    sum(greatest(m - n, 0))::BIGINT AS only_old,
    sum(greatest(n - m, 0))::BIGINT AS only_new,
    CASE WHEN sum(m) = 0 THEN 'added' WHEN sum(n) = 0 THEN 'removed' ELSE 'changed' END AS change
FROM copies
GROUP BY region, id
HAVING bool_or(m != n)
