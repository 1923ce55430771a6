SELECT
    line_id,
    present && ['addr:street', 'addr:postcode', 'addr:city'] AS has_address,
    t['addr:street'] || coalesce(' ' || t['addr:housenumber'], '') AS freeform,
    t['addr:city'] AS locality,
    t['addr:postcode'] AS postcode,
    CASE WHEN has_address THEN coalesce(country_code, '') END AS country,
    ifnull(t['website'], t['contact:website']) AS website,
    ifnull(t['phone'], t['contact:phone']) AS phone,
    ifnull(t['email'], t['contact:email']) AS email
FROM parsed_features
LEFT JOIN map_regions USING (region)
