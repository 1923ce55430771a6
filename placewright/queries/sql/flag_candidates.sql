SELECT
    line_id,
    CASE
        WHEN is_closed_landmark OR is_search_area OR is_functional_building THEN true
        WHEN is_technical THEN false
        WHEN NOT (
            is_utility OR present && ['name', 'brand']
            OR 'operator' IN present AND 'man_made' NOT IN present
        ) THEN false
        WHEN NOT (
            is_utility OR is_named_natural
            OR present && [
                'aeroway', 'amenity', 'craft', 'healthcare', 'leisure', 'office', 'railway', 'shop',
                'tourism'
            ]
            OR present && ['name', 'brand'] AND present && ['historic', 'company', 'man_made']
            OR is_corroborated AND NOT present && ['barrier', 'power', 'highway']
                AND (is_area OR 'building' NOT IN present)
        ) THEN false
        WHEN present && ['company', 'craft', 'healthcare', 'historic', 'office', 'shop'] THEN true
        WHEN is_furniture AND coalesce(t['tourism'], 'information') = 'information' THEN false
        ELSE NOT is_sign OR 'leisure' IN present OR 'amenity' IN present AND NOT is_furniture
    END AS is_candidate
FROM parsed_features
JOIN flag_minor_objects USING (line_id)
JOIN flag_closed_landmarks USING (line_id)
JOIN flag_search_areas USING (line_id)
JOIN flag_named_evidence USING (line_id)
