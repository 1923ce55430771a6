-- The lists are the major facilities by key.
WITH signals AS (
    SELECT
        line_id,
        bool_or(
            key SIMILAR TO '(?s)end_date|ruins|(demolished|razed|removed|abandoned|was):.*'
            OR (key, value) = ('abandoned', 'yes')
        ) AS gone,
        bool_or(key = 'name')
            AND bool_or(key SIMILAR TO 'wikidata|wikipedia|operator|brand|addr:(street|postcode|city)') AS known,
        bool_or(
            key SIMILAR TO '(disused|construction):(amenity|tourism|leisure|aeroway|railway)'
            OR key IN ('disused', 'construction') AND value NOT IN ('', 'no')
            OR key IN ('renovation', 'temporary:closure', 'reopening_date')
            OR (key, value) = ('opening_hours:covid19', 'open')
        ) AS closed
    FROM feature_tags
    GROUP BY line_id
)
SELECT
    line_id,
    (
        closed AND known AND NOT gone
        AND (is_area OR 'building' IN present OR osm_type IN ('way', 'relation'))
        AND (
            amenity IN (
                'arts_centre', 'college', 'concert_hall', 'convention_center', 'courthouse',
                'ferry_terminal', 'hospital', 'library', 'museum', 'opera_house', 'planetarium',
                'sports_centre', 'stadium', 'theater', 'theatre', 'townhall', 'university'
            )
            OR tourism IN ('aquarium', 'theme_park', 'zoo')
            OR leisure IN ('sports_centre', 'stadium', 'water_park')
            OR railway = 'station'
            OR aeroway = 'aerodrome'
        )
    ) IS TRUE AS is_closed_landmark
FROM parsed_features
JOIN effective_tags USING (line_id)
LEFT JOIN signals USING (line_id)
