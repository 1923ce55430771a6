-- The list gives each band's range of scores and its target share in percent.
WITH banded AS (
    SELECT build_no, region, if(isnan(confidence), NULL, confidence) AS score, unnest([
        {band: 'top', low: 0.9, high: NULL, least: 15, most: 25},
        {band: 'good', low: 0.8, high: 0.9, least: 35, most: 45},
        {band: 'basic', low: 0.6, high: 0.8, least: 25, most: 35},
        {band: 'low', low: NULL, high: 0.6, least: 5, most: 10}
    ]) AS b
    FROM published_places
)
SELECT
    build_no,
    region,
    b.band AS band,
    count(score) FILTER ((score >= b.low AND score < b.high) IS NOT FALSE) AS n_places,
    100 * n_places / nullif(count(score), 0) AS percent,
    (percent BETWEEN b.least AND b.most) IS TRUE AS on_target
FROM banded
GROUP BY build_no, region, b
