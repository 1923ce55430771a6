-- The table lists each platform's tags in order of precedence, and where its profiles are.
WITH platforms(keys, base) AS (
    VALUES
        (['contact:facebook', 'facebook'], 'www.facebook.com/'),
        (['contact:instagram', 'instagram'], 'www.instagram.com/'),
        (['contact:twitter', 'contact:x', 'twitter'], 'x.com/'),
        (['contact:linkedin', 'linkedin'], 'www.linkedin.com/company/'),
        (['contact:youtube', 'youtube'], 'www.youtube.com/'),
        (['contact:tiktok', 'tiktok'], 'www.tiktok.com/@')
), chosen AS (
    SELECT
        line_id,
        base,
        regexp_replace(arg_min(value, list_position(keys, key)), '^\p{Zs}+|\p{Zs}+$', '', 'g') AS v
    FROM feature_tags
    JOIN platforms ON key IN keys
    GROUP BY ALL
), links AS (
    SELECT DISTINCT
        line_id,
        CASE
            WHEN regexp_matches(v, '(?i)^https?://') THEN v
            WHEN regexp_matches(v, '(?i)^www\.|(facebook|instagram|twitter|x|linkedin|youtube|tiktok)\.com/')
                THEN 'https://' || v
            WHEN 'linkedin' IN base AND regexp_matches(v, '(?i)^(in|company)/')
                THEN 'https://www.linkedin.com/' || v
            ELSE 'https://' || base || ltrim(if(v[1] = '@', v[2:], v), '/')
        END AS link
    FROM chosen
    WHERE v != ''
)
SELECT line_id, coalesce(list_sort(list(link) FILTER (link IS NOT NULL)), []) AS socials
FROM parsed_features
LEFT JOIN links USING (line_id)
GROUP BY line_id
