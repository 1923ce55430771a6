SELECT line_id, unnest(map_entries(t), recursive := true) FROM parsed_features
