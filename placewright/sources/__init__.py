"""Readers and writers: map exports, raw extracts, category mappings and GeoParquet."""
