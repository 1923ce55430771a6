WITH rule_steps(step, keys) AS (
    VALUES
        (2, ['amenity', 'shop']),
        (3, ['tourism']),
        (4, ['leisure', 'office', 'company']),
        (6, [
            'craft', 'healthcare', 'historic', 'natural', 'railway', 'aeroway', 'highway',
            'man_made', 'emergency', 'landuse'
        ])
), offers(line_id, step, precedence, category) AS (
    SELECT line_id, 1, 0, subtag_category FROM subtag_categories
    UNION ALL SELECT line_id, 3, 0, information_category FROM subtag_categories
    UNION ALL
    SELECT line_id, step, list_position(keys, key), rule FROM tag_rules JOIN rule_steps ON key IN keys
    UNION ALL SELECT line_id, if(key = 'company', 5, 7), 1, implied FROM tag_rules
    UNION ALL
    SELECT line_id, 7, 0, 'corporate_or_business_office' FROM flag_named_evidence WHERE is_corroborated
    UNION ALL
    SELECT line_id, 8, list_position([
        'amenity', 'shop', 'tourism', 'leisure', 'highway', 'man_made', 'emergency', 'landuse', 'natural'
    ], key), value
    FROM tag_rules
    WHERE (key, value) != ('tourism', 'information')
    UNION ALL SELECT line_id, 9, 0, 'point_of_interest' FROM parsed_features
)
SELECT line_id, first(category ORDER BY step, precedence) AS category, min(step) AS step
FROM offers
WHERE category IS NOT NULL AND precedence IS NOT NULL
GROUP BY line_id
