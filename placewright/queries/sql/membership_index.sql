SELECT DISTINCT ON (region, member_id)
    region,
    member_id,
    relation_id,
    member_role,
    nullif(parent_id, member_id) AS parent_osm_id,
    if(parent_osm_id IS NULL, NULL, ifnull(site_type, relation_type)) AS parent_feature_kind
FROM read_relation_members
JOIN relation_parents USING (region, relation_id)
ORDER BY
    if(
        'parking' IN (relation_type, site_type), 0,
        list_position(['site', 'building', 'associatedStreet', 'cluster'], relation_type)
    ) NULLS LAST,
    relation_id,
    member_role NULLS LAST,
    ifnull(site_type, relation_type) NULLS LAST
