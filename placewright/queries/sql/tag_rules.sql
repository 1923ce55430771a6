-- Each feature's effective tags, with the category that the primary lookup gives for each.
WITH effective AS (
    SELECT line_id, key, value
    FROM feature_tags
    WHERE key NOT IN ('amenity', 'tourism', 'leisure', 'aeroway', 'railway', 'office')
    UNION ALL
    SELECT line_id, key, value
    FROM effective_tags UNPIVOT (value FOR key IN (amenity, tourism, leisure, aeroway, railway, office))
)
SELECT
    effective.*,
    category AS rule,
    CASE
        WHEN key = 'company' AND value IN (
            'computer', 'it', 'software', 'software_development', 'tech', 'technology',
            'web_development'
        ) THEN 'information_technology_company'
        WHEN key = 'company' OR (key, value) = ('building', 'office') THEN 'corporate_or_business_office'
        WHEN (key, value) = ('building', 'school') THEN 'school'
    END AS implied
FROM effective
LEFT JOIN category_lookups ON lookup = 'primary' AND entry = key || '=' || value
