SELECT *, map_keys(t) AS present FROM parsed_lines WHERE status = 'feature'
