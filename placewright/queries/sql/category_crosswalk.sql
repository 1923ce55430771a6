WITH own AS (
    SELECT id AS place_id, min(categories.primary) AS own_category
    FROM published_places
    WHERE build_no = 2
    GROUP BY id
), votes AS (
    SELECT own_category, categories.primary AS theirs, count(*) AS n
    FROM match_provider_places
    JOIN own USING (place_id)
    JOIN provider_places ON id = provider_id
    WHERE own_category IS NOT NULL AND theirs IS NOT NULL
    GROUP BY ALL
)
SELECT
    own_category,
    first(theirs ORDER BY n DESC, theirs) AS provider_category,
    sum(n)::BIGINT AS n_pairs,
    max(n) AS n_agreeing,
    provider_category != own_category AS renamed
FROM votes
GROUP BY own_category
