-- The lists are the name suffixes that are no language, and the variant of each kind of name.
WITH filled AS (
    SELECT *, split_part(key, ':', -1) AS suffix FROM feature_tags WHERE value != ''
), translations AS (
    SELECT line_id, suffix || '=' || arg_min(value, length(key)) AS entry
    FROM filled
    WHERE key SIMILAR TO 'name:[^:]*|alt_name|int_name' AND suffix NOT IN (
        'botanical', 'etymology', 'genitive', 'left', 'prefix', 'right', 'signed', 'source'
    )
    GROUP BY line_id, suffix
), variants(stem, variant) AS (
    VALUES
        ('alt_name', 'alternate'), ('nickname', 'alternate'), ('official_name', 'official'),
        ('short_name', 'short'), ('loc_name', 'local'), ('reg_name', 'regional'),
        ('int_name', 'international')
), further AS (
    SELECT line_id, variant || ':' || if(key = stem, '', suffix) || '=' || value AS entry
    FROM filled
    JOIN variants
        ON key = stem
        OR stem != 'int_name' AND key LIKE stem || ':%' AND key NOT LIKE stem || ':%:%'
)
SELECT
    line_id,
    coalesce(t['name'], t['brand']) AS name,
    coalesce((SELECT list_sort(list(entry)) FROM translations WHERE line_id = f.line_id), []) AS common,
    (SELECT list_sort(list(entry)) FROM further WHERE line_id = f.line_id) AS rules
FROM parsed_features AS f
