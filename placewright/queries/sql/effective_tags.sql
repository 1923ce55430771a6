-- The list holds the company values of information technology firms.
WITH ranked AS (
    SELECT
        line_id,
        regexp_replace(key, '^(disused|construction):', '') AS base,
        arg_min(value, length(key)) AS value
    FROM feature_tags
    GROUP BY ALL
), resolved AS (
    SELECT line_id, map(list(base), list(value)) AS r FROM ranked GROUP BY line_id
)
SELECT
    line_id,
    r['amenity'] AS amenity,
    r['tourism'] AS tourism,
    r['leisure'] AS leisure,
    r['aeroway'] AS aeroway,
    r['railway'] AS railway,
    CASE
        WHEN 'office' IN present THEN t['office']
        WHEN t['company'] IN (
            'computer', 'it', 'software', 'software_development', 'tech', 'technology',
            'web_development'
        ) THEN 'it'
        WHEN 'company' IN present OR is_corroborated AND NOT present && [
            'aeroway', 'amenity', 'craft', 'healthcare', 'historic', 'leisure', 'man_made',
            'natural', 'railway', 'shop', 'tourism'
        ] THEN 'company'
    END AS office
FROM parsed_features
JOIN flag_named_evidence USING (line_id)
LEFT JOIN resolved USING (line_id)
