-- Each line's status and, for a feature, its metadata and its tags as the map t.
WITH cleaned AS (
    SELECT line_id, region, replace(line, chr(30), '') AS text FROM feature_lines
), documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS doc
    FROM cleaned
), members AS (
    SELECT
        *,
        doc ->> '$.geometry.type' AS geometry_type,
        coalesce(TRY_CAST(doc -> 'properties' AS MAP(VARCHAR, VARCHAR)), MAP {}) AS given
    FROM documents
)
SELECT
    line_id,
    region,
    CASE
        WHEN doc IS NOT NULL THEN 'feature'
        WHEN regexp_full_match(text, '[\s\pZ]*') THEN 'blank'
        ELSE 'malformed'
    END AS status,
    format('osm:{}/{}', given['@type'], given['@id']) AS id,
    given['@type'] AS osm_type,
    TRY_CAST(regexp_extract(given['@version'], '^[-+]?\d+$') AS INTEGER) AS version,
    make_timestamp(1000000 * TRY_CAST(regexp_extract(given['@timestamp'], '^[-+]?\d{1,11}$') AS BIGINT))
        AS edited_at,
    geometry_type,
    coalesce(geometry_type IN ('Polygon', 'MultiPolygon'), false) AS is_area,
    map_from_entries(
        list_filter(map_entries(given), lambda e: e.value IS NOT NULL AND e.key NOT LIKE '@%')
    ) AS t
FROM members
