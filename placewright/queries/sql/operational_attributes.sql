WITH accepted AS (
    SELECT line_id, list_sort(list(key[9:])) AS methods
    FROM feature_tags
    WHERE key SIMILAR TO 'payment:[^:]*' AND value IN ('yes', 'only')
    GROUP BY line_id
)
SELECT
    line_id,
    coalesce(methods, []) AS payment_methods,
    ifnull(t['level'], t['layer']) AS level,
    t['ref'] AS ref,
    t['opening_hours'] AS opening_hours,
    t['cuisine'] AS cuisine,
    t['wheelchair'] AS wheelchair,
    t['ele'] AS ele,
    t['operator'] AS operator,
    t['delivery'] AS delivery,
    t['takeaway'] AS takeaway
FROM parsed_features
LEFT JOIN accepted USING (line_id)
