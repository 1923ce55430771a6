WITH held AS (
    SELECT region, build_no, count(*) AS n_rows
    FROM published_places
    WHERE build_no IN (1, 2)
    GROUP BY region, build_no
    QUALIFY build_no = max(build_no) OVER (PARTITION BY region)
), ids AS (
    SELECT region, id, bool_or(build_no = 1) AS was, bool_or(build_no = 2) AS stays
    FROM published_places
    GROUP BY ALL
)
SELECT
    held.*,
    count(*) FILTER (stays AND NOT was) AS inserted,
    count(*) FILTER (stays AND was) AS replaced,
    count(*) FILTER (was AND NOT stays AND build_no = 2) AS deleted
FROM held
JOIN ids USING (region)
GROUP BY ALL
