-- How many of the five signs of careful mapping each feature shows.
SELECT line_id, count(DISTINCT split_part(key, ':', 1)) AS n_rich
FROM feature_tags
WHERE key IN ('wheelchair', 'cuisine', 'delivery', 'takeaway')
    OR key LIKE 'payment:%' AND value IN ('yes', 'only')
GROUP BY line_id
