-- The long pattern holds the words that suggest a closure.
WITH ended AS (
    SELECT DISTINCT line_id, 40 AS ended_points
    FROM feature_tags
    WHERE key SIMILAR TO '(?s)end_date|(disused|abandoned|was|demolished):.*'
        OR key IN ('disused', 'abandoned') AND value NOT IN ('', 'no')
)
SELECT
    line_id,
    coalesce(ended_points, 0)
    + if(regexp_matches(
        lower(concat(t['note'], ' ', t['fixme'], ' ', t['FIXME'])),
        '\b(closed|geschlossen|demolished|abgerissen|weg|nicht mehr|does not exist)\b'
    ), 35, 0)
    + if(year(edited_at) <= 2018 AND contact = 0, 15, 0)
    + if(
        coalesce(version, 1) = 1 AND NOT is_area AND n_rich IS NULL AND contact + hours = 0
        AND NOT present && ['building', 'addr:street', 'addr:postcode'], 8, 0
    ) AS penalty,
    least(99, greatest(10, 60 + bonus - penalty)) AS points,
    points / 100 AS confidence
FROM parsed_features
JOIN confidence_bonuses USING (line_id)
LEFT JOIN rich_signals USING (line_id)
LEFT JOIN ended USING (line_id)
