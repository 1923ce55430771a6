WITH rules AS (
    SELECT regexp_replace(COLUMNS(*), '^\p{Zs}+|\p{Zs}+$', '', 'g') FROM category_rules
), clauses AS (
    SELECT
        category,
        length(split_part(tag_expr, ',', 2)) AS specialisation,
        list_transform([1, 2, 3], lambda n: split_part(split_part(tag_expr, ',', n), '=', 1)) AS k,
        list_transform([1, 2, 3], lambda n: split_part(split_part(tag_expr, ',', n), '=', 2)) AS v,
        k[1] || '=' || v[1] AS main
    FROM rules
    WHERE category != '' AND tag_expr != ''
), refinements(lookup, main, clause, key) AS (
    VALUES
        ('cuisine', 'amenity=restaurant', 2, 'cuisine'),
        ('station', 'railway=station', 2, 'station'),
        ('pitch', 'leisure=pitch', 2, 'sport'),
        ('sports_centre', 'leisure=sports_centre', 2, 'sport'),
        ('track', 'leisure=track', 2, 'sport'),
        ('denomination', 'amenity=place_of_worship', 2, 'denomination'),
        ('denomination', 'amenity=place_of_worship', 3, 'denomination')
), faiths AS (
    SELECT * FROM clauses WHERE main = 'amenity=place_of_worship' AND k[2] = 'religion'
)
SELECT 'primary' AS lookup, main AS entry, first(category ORDER BY specialisation, category) AS category
FROM clauses WHERE main != 'tourism=information' GROUP BY main
UNION ALL
SELECT lookup, v[clause], min(category)
FROM clauses JOIN refinements USING (main) WHERE k[clause] = key GROUP BY 1, 2
UNION ALL
SELECT 'religion', v[2], min(category) FROM faiths WHERE k[3] = '' GROUP BY 2
UNION ALL
SELECT 'religion_denomination', v[2] || '=' || v[3], min(category)
FROM faiths WHERE k[3] = 'denomination' GROUP BY 2
