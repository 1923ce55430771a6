SELECT
    region,
    relation_id,
    first(member_id ORDER BY
        CASE
            WHEN member_role IN ('building', 'outer', 'parking', 'perimeter', 'site') THEN 'a'
            ELSE if(member_id LIKE 'osm:node/%', 'c', 'b')
        END,
        member_id
    ) FILTER (coalesce(member_role, '') NOT SIMILAR TO 'access|entrance|entry|exit') AS parent_id,
    count(DISTINCT member_id) AS n_members
FROM read_relation_members
GROUP BY region, relation_id
