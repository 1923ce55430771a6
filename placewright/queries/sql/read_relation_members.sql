WITH fields AS (
    SELECT line_id, region, string_split(line, ' ') AS fields FROM relation_lines WHERE line[1] = 'r'
), lists AS (
    SELECT
        *,
        string_split(list_filter(fields, lambda f: f[1] = 'T')[1][2:], ',') AS tags,
        string_split(list_filter(fields, lambda f: f[1] = 'M')[1][2:], ',') AS members
    FROM fields
)
SELECT
    line_id,
    n::INTEGER AS position,
    region,
    'osm:relation/' || regexp_extract(fields[1], '^r\d*')[2:] AS relation_id,
    nullif(list_filter(tags, lambda pair: pair[:5] = 'type=')[1][6:], '') AS relation_type,
    nullif(list_filter(tags, lambda pair: pair[:5] = 'site=')[1][6:], '') AS site_type,
    format(
        'osm:{}/{}',
        coalesce(MAP {'n': 'node', 'w': 'way'}[member[1]], 'relation'),
        regexp_extract(member, '^[nwr]\d*')[2:]
    ) AS member_id,
    nullif(string_split(member, '@')[2].replace('%20%', ' ').replace('%20', ' '), '') AS member_role
FROM lists, unnest(list_filter(members, lambda m: m != '')) WITH ORDINALITY AS listed(member, n)
