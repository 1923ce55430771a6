SELECT
    line_id,
    status,
    id,
    version,
    replace(edited_at::VARCHAR, ' ', 'T') || 'Z' AS update_time,
    geometry_type,
    CASE WHEN status = 'feature' THEN is_area END AS is_area,
    tags
FROM parsed_lines
LEFT JOIN (
    SELECT line_id, list_sort(list(key || '=' || value)) AS tags FROM feature_tags GROUP BY line_id
) USING (line_id)
