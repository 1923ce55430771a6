WITH resolved AS (
    SELECT
        *,
        (region, type, ref) IN (SELECT region, element_type, element_id FROM map_elements) AS here,
        (type, ref) IN (SELECT element_type, element_id FROM map_elements) AS anywhere
    FROM map_links
)
SELECT
    region,
    element_type,
    element_id,
    count(*)::INTEGER AS n_references,
    count_if(NOT here)::INTEGER AS n_missing,
    count_if(anywhere AND NOT here)::INTEGER AS n_elsewhere
FROM resolved
GROUP BY ALL
HAVING n_missing > 0
