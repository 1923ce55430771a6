WITH used AS (
    SELECT regexp_replace(category, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS category FROM category_rules
), listed AS (
    SELECT regexp_replace(category, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS category FROM category_paths
)
SELECT 'orphan_category' AS problem, category, NULL::VARCHAR AS detail, count(*) AS occurrences
FROM used ANTI JOIN listed USING (category) WHERE category != '' GROUP BY category
UNION ALL
SELECT 'blank_taxonomy_row', category, path, count(*)
FROM category_paths
WHERE coalesce(category, '') SIMILAR TO '\p{Zs}*' OR coalesce(path, '') SIMILAR TO '\p{Zs}*'
GROUP BY category, path
UNION ALL
SELECT 'duplicate_rule', category, tag_expr, count(*)
FROM category_rules GROUP BY category, tag_expr HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_category', category, NULL, count(*)
FROM category_paths GROUP BY category HAVING count(*) > 1
