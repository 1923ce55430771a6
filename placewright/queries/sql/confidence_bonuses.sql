WITH dated AS (
    SELECT
        *,
        regexp_extract(coalesce(t['check_date'], t['survey:date'], t['lastcheck']), '^\d{4}') AS checked
    FROM parsed_features
)
SELECT
    line_id,
    CASE WHEN checked >= '2024' THEN 15 WHEN checked >= '2021' THEN 8 ELSE 0 END AS survey,
    if(regexp_matches(t['opening_hours'], '\P{Zs}'), 10, 0) AS hours,
    if(present && ['website', 'contact:website', 'phone', 'contact:phone'], 8, 0) AS contact,
    if(present && ['wikidata', 'wikipedia'], 6, 0) AS entity,
    if(n_rich >= 2, 5, 0) AS richness,
    if(is_area OR present && ['building', 'building:part'], 5, 0) AS anchor,
    if(version >= 3, 3, 0) AS revision,
    least(39, survey + hours + contact + entity + richness + anchor + revision) AS bonus
FROM dated
LEFT JOIN rich_signals USING (line_id)
