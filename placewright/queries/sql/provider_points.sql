-- The provider's places that have a point, with the form in which names are compared.
SELECT
    *,
    bbox.xmin AS lon,
    bbox.ymin AS lat,
    lower(regexp_replace(names.primary, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS name_key
FROM provider_places
WHERE isfinite(bbox.xmin) AND isfinite(bbox.ymin)
