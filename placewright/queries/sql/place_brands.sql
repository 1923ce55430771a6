WITH localised AS (
    SELECT line_id, list_sort(list(key[7:] || '=' || value)) AS entries
    FROM feature_tags
    WHERE key SIMILAR TO 'brand:[^:]*' AND key NOT SIMILAR TO 'brand:wiki(data|pedia)' AND value != ''
    GROUP BY line_id
)
SELECT line_id, t['brand'] AS brand, t['brand:wikidata'] AS wikidata, coalesce(entries, []) AS common
FROM parsed_features
LEFT JOIN localised USING (line_id)
