-- The table lists the classes in order, each with its defining tag and the tags that exclude.
WITH classes(precedence, feature_class, defining, excluding) AS (
    VALUES
        (1, 'airport', 'aeroway=aerodrome', 'aerodrome:type=(glider|ultralight)'),
        (2, 'station', 'railway=station',
            'station=(subway|light_rail)|service=(yard|siding|spur|crossover)|usage=freight'),
        (3, 'hospital', 'amenity=hospital', '(?s)hospital:unit=.*|building=(chapel|garage|parking)'),
        (4, 'university', 'amenity=university', 'building=(dormitory|residential)'),
        (5, 'museum', 'tourism=museum', ''),
        (6, 'zoo', 'tourism=zoo', ''),
        (7, 'aquarium', 'tourism=aquarium', ''),
        (8, 'theme_park', 'tourism=theme_park', ''),
        (9, 'stadium', 'leisure=stadium', ''),
        (10, 'castle', 'historic=castle', ''),
        (11, 'monument', 'historic=monument', ''),
        (12, 'mall', 'shop=mall', ''),
        (13, 'theatre', 'amenity=theatre', '')
), pairs AS (
    SELECT line_id, key || '=' || value AS pair FROM feature_tags
)
SELECT line_id, id, arg_min(feature_class, precedence) AS feature_class
FROM parsed_features AS f
JOIN pairs USING (line_id)
JOIN classes ON pair = defining
WHERE (feature_class != 'airport' OR present && ['iata', 'icao'])
    AND NOT EXISTS (SELECT 1 FROM pairs AS p WHERE p.line_id = f.line_id AND p.pair SIMILAR TO excluding)
GROUP BY line_id, id
