-- The lists are the searched grounds by key, and last the plain land uses that rule them out.
SELECT
    line_id,
    (
        (is_area OR 'building' IN present OR osm_type IN ('way', 'relation'))
        AND regexp_matches(t['name'], '\P{Zs}')
        AND (
            t['landuse'] IN (
                'allotments', 'cemetery', 'military', 'orchard', 'quarry', 'recreation_ground',
                'village_green', 'vineyard', 'winter_sports'
            ) OR t['leisure'] IN (
                'beach_resort', 'common', 'disc_golf_course', 'dog_park', 'garden', 'golf_course',
                'marina', 'miniature_golf', 'nature_reserve', 'park', 'pitch', 'recreation_ground',
                'sports_centre', 'stadium', 'track', 'water_park'
            ) OR t['amenity'] IN (
                'arts_centre', 'college', 'community_centre', 'events_venue', 'exhibition_centre',
                'grave_yard', 'hospital', 'marketplace', 'place_of_worship', 'school', 'university'
            ) OR t['tourism'] IN (
                'aquarium', 'attraction', 'camp_site', 'caravan_site', 'picnic_site', 'theme_park',
                'zoo'
            ) OR t['historic'] IN (
                'archaeological_site', 'battlefield', 'castle', 'fort', 'memorial', 'monument',
                'ruins'
            )
        )
        AND coalesce(t['landuse'], '') NOT IN (
            'basin', 'brownfield', 'commercial', 'construction', 'depot', 'farmland', 'farmyard',
            'forest', 'garages', 'grass', 'greenfield', 'heath', 'industrial', 'landfill', 'meadow',
            'railway', 'reservoir', 'residential', 'scrub'
        )
    ) IS TRUE AS is_search_area
FROM parsed_features
