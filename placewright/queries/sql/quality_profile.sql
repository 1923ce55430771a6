SELECT
    build_no,
    region,
    CASE
        WHEN confidence IS NULL OR isnan(confidence) THEN 'unknown'
        WHEN confidence < 0.40 THEN 'low'
        WHEN confidence < 0.55 THEN 'basic'
        WHEN confidence < 0.70 THEN 'standard'
        WHEN confidence < 0.85 THEN 'high'
        ELSE 'top'
    END AS tier,
    count(*) AS n_places,
    count(opening_hours) AS with_hours,
    count(*) FILTER (greatest(len(websites), len(phones), len(emails)) > 0) AS with_contact,
    count(*) FILTER (len(addresses) > 0) AS with_address,
    count(wheelchair) AS with_wheelchair,
    count(brand.names.primary) AS with_brand,
    count(*) FILTER (version >= 3) AS mature,
    count(*) FILTER (opening_hours SIMILAR TO '\p{Zs}*24/7\p{Zs}*') AS always_open
FROM published_places
GROUP BY ALL
