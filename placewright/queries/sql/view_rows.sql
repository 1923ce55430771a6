-- Every view with every located row of its dataset.
WITH views AS (
    SELECT *, lower(regexp_replace(name_text, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS sought FROM map_views
)
SELECT
    view_id,
    id,
    p.lon BETWEEN v.xmin AND v.xmax AND p.lat BETWEEN v.ymin AND v.ymax AS in_view,
    6371000 * sqrt((radians(p.lon - v.lon) * cos(radians(v.lat))) ** 2 + radians(p.lat - v.lat) ** 2)
        AS distance_m,
    (coalesce(sought, '') = '' OR instr(lower(names.primary), sought) > 0)
    AND (category IS NULL OR category = categories.primary)
    AND (quality IS NULL OR NOT isnan(confidence) AND (
        quality = 'low' AND confidence < 0.4
        OR confidence >= MAP {'top': 0.85, 'high': 0.70, 'standard': 0.55, 'basic': 0.40}[quality]
    ))
    AND (needs IS NULL OR CASE needs
        WHEN 'hours' THEN opening_hours IS NOT NULL
        WHEN 'wheelchair' THEN wheelchair IS NOT NULL
        WHEN 'cuisine' THEN cuisine IS NOT NULL
        WHEN 'brand' THEN brand.names.primary IS NOT NULL
        WHEN 'contact' THEN greatest(len(websites), len(phones), len(emails)) > 0
    END) AS passes
FROM views AS v
JOIN published_points AS p USING (build_no, region)
