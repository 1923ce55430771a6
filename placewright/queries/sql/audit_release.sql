-- The list holds the categories of street furniture.
SELECT
    build_no,
    region,
    count(*) AS n_places,
    count(*) - count(DISTINCT id) AS repeated_ids,
    count(*) - count(categories.primary) AS no_category,
    count(*) - count(*) FILTER (isfinite(bbox.xmin) AND isfinite(bbox.ymin)) AS no_point,
    count(*) - count(*) FILTER (version >= 1) AS bad_version,
    count(*) - count(sources[1].update_time)
        FILTER (sources[1].dataset = 'OpenStreetMap' AND sources[1].license = 'ODbL-1.0') AS bad_source,
    count(*) - count(*) FILTER (confidence BETWEEN 0.10 AND 0.99) AS bad_confidence,
    count(*) FILTER (categories.primary IN (
        'bench', 'board', 'feeding_place', 'grit_bin', 'guidepost', 'hunting_stand', 'shelter',
        'ticket_validator', 'waste_basket', 'waste_disposal'
    )) AS furniture,
    count(*) - count(*) FILTER (operating_status IN ('active', 'temporarily_unavailable')) AS bad_status,
    count(area_m2) FILTER (area_m2 < 1 OR id LIKE 'osm:node/%') AS bad_area,
    count(parent_osm_id) FILTER (relation_id IS NULL OR parent_osm_id = id) AS bad_link,
    greatest(
        repeated_ids, no_category, no_point, bad_version, bad_source, bad_confidence, furniture,
        bad_status, bad_area, bad_link
    ) = 0 AS passed
FROM published_places
GROUP BY build_no, region
