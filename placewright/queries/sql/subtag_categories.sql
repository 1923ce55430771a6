-- The pattern holds the names by which tourist offices are recognised.
WITH described AS (
    SELECT
        *,
        string_split(t['cuisine'], ';')[1] AS cuisine,
        string_split(t['sport'], ';')[1] AS sport,
        if(amenity = 'place_of_worship', string_split(t['religion'], ';')[1], NULL) AS religion,
        if(amenity = 'place_of_worship', string_split(t['denomination'], ';')[1], NULL) AS denomination
    FROM parsed_features
    JOIN effective_tags USING (line_id)
), probes(line_id, precedence, lookup, entry) AS (
    SELECT line_id, 1, 'cuisine', cuisine FROM described WHERE amenity = 'restaurant'
    UNION ALL SELECT line_id, 2, 'station', t['station'] FROM described WHERE railway = 'station'
    UNION ALL SELECT line_id, 3, leisure, sport FROM described WHERE leisure SIMILAR TO 'pitch|sports_centre|track'
    UNION ALL SELECT line_id, 4, 'religion_denomination', religion || '=' || denomination FROM described
    UNION ALL SELECT line_id, 5, 'denomination', denomination FROM described
    UNION ALL SELECT line_id, 6, 'religion', religion FROM described
), hits AS (
    SELECT line_id, arg_min(category, precedence) AS subtag_category
    FROM probes
    JOIN category_lookups USING (lookup, entry)
    GROUP BY line_id
)
SELECT
    line_id,
    subtag_category,
    CASE WHEN tourism = 'information' THEN coalesce(
        regexp_replace(t['information'], '^(office|visitor_centre)$', 'visitor_center'),
        if(regexp_matches(
            lower(coalesce(t['name'], t['brand'])),
            '(?s)office du tourisme|fremdenverkehr|syndicat d''initiative|tourist.*info|visitor.*cent'
        ), 'visitor_center', NULL)
    ) END AS information_category
FROM described
LEFT JOIN hits USING (line_id)
