-- The lists are the functional building types and the natural features.
SELECT
    line_id,
    (is_area AND t['name'] != '' AND t['building'] IN (
        'civic', 'college', 'commercial', 'fire_station', 'government', 'hospital', 'hotel',
        'industrial', 'kindergarten', 'office', 'retail', 'school', 'sports_hall', 'stadium',
        'train_station', 'transportation', 'university', 'warehouse'
    )) IS TRUE AS is_functional_building,
    ('name' IN present AND t['natural'] IN (
        'bare_rock', 'bay', 'beach', 'cape', 'cave_entrance', 'cliff', 'desert', 'dune', 'geyser',
        'glacier', 'gorge', 'hot_spring', 'peak', 'peninsula', 'rock', 'sinkhole', 'spring', 'stone',
        'tree', 'valley', 'volcano', 'water', 'waterfall', 'wood'
    )) IS TRUE AS is_named_natural,
    line_id IN (
        SELECT line_id
        FROM feature_tags
        WHERE regexp_matches(value, '\P{Zs}')
        GROUP BY line_id
        HAVING bool_or(key = 'name') AND bool_or(key SIMILAR TO 'wikidata|(contact:)?(website|phone|email)')
    ) AS is_corroborated
FROM parsed_features
