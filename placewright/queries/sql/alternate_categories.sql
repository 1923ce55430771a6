WITH roles AS (
    SELECT * FROM tag_rules WHERE key IN (
        'amenity', 'craft', 'healthcare', 'highway', 'historic', 'landuse', 'leisure', 'natural',
        'office', 'shop', 'tourism'
    )
), pieces AS (
    SELECT line_id, key, n, regexp_replace(piece, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS piece
    FROM feature_tags, unnest(string_split(value, ';')) WITH ORDINALITY AS split(piece, n)
    WHERE key IN ('cuisine', 'sport')
), offers(line_id, offer) AS (
    SELECT line_id, value FROM roles
    UNION SELECT line_id, rule FROM roles
    UNION SELECT line_id, rule FROM tag_rules WHERE key = 'company'
    UNION SELECT line_id, implied FROM tag_rules
    UNION SELECT line_id, piece FROM pieces
    UNION
    SELECT line_id, category
    FROM pieces JOIN category_lookups ON lookup = 'cuisine' AND entry = piece
    WHERE key = 'cuisine' AND n <= 2
)
SELECT line_id, coalesce(list_sort(list(offer) FILTER (offer NOT IN ('', category))), []) AS alternates
FROM primary_categories
LEFT JOIN offers USING (line_id)
GROUP BY line_id
