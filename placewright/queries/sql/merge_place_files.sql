SELECT build_no, id, count(*) AS copies, max(version) AS max_version FROM published_places GROUP BY ALL
