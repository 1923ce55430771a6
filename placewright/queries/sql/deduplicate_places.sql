WITH keyed AS (
    SELECT
        build_no,
        region,
        id,
        confidence,
        coalesce(version, 1) AS version,
        CASE
            WHEN names.primary != '' AND categories.primary IS NOT NULL
                AND isfinite(bbox.xmin) AND isfinite(bbox.ymin)
            THEN [
                lower(regexp_replace(names.primary, '^\p{Zs}+|\p{Zs}+$', '', 'g')),
                categories.primary,
                round(bbox.xmin * 1000)::BIGINT::VARCHAR,
                round(bbox.ymin * 1000)::BIGINT::VARCHAR
            ]
            ELSE [id]
        END AS venue
    FROM published_places
)
SELECT * EXCLUDE (venue), count(*) OVER (PARTITION BY build_no, region, venue) AS group_size
FROM keyed
QUALIFY 1 = row_number() OVER (
    PARTITION BY build_no, region, venue
    ORDER BY
        id LIKE 'osm:relation/%' DESC, id LIKE 'osm:way/%' DESC, confidence DESC NULLS LAST,
        version DESC, id
)
