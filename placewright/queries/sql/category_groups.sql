WITH paths AS (
    SELECT regexp_replace(COLUMNS(*), '^\p{Zs}+|\p{Zs}+$', '', 'g') FROM category_paths
), roots AS (
    SELECT category, split_part(regexp_replace(min(path), '[\[\]]', '', 'g'), ',', 1) AS root
    FROM paths
    WHERE category != '' AND path != ''
    GROUP BY category
)
SELECT
    build_no,
    region,
    CASE
        WHEN coalesce(root, categories.primary) SIMILAR TO 'food|retail|health|lodging|culture|civic|transport'
            THEN coalesce(root, categories.primary)
        ELSE 'other'
    END AS category_group,
    count(*) AS n_places,
    count(DISTINCT categories.primary) AS n_categories
FROM published_places
LEFT JOIN roots ON category = categories.primary
GROUP BY ALL
