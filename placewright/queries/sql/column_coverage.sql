WITH filled AS (
    SELECT
        build_no,
        region,
        count(*) AS n_places,
        count(id) AS id,
        count(geometry) AS geometry,
        count(names.primary) AS "names.primary",
        count(map_keys(names.common)[1]) AS "names.common",
        count(nullif(len(names.rules), 0)) AS "names.rules",
        count(categories.primary) AS "categories.primary",
        count(nullif(len(categories.alternate), 0)) AS "categories.alternate",
        count(nullif(len(websites), 0)) AS websites,
        count(nullif(len(phones), 0)) AS phones,
        count(nullif(len(emails), 0)) AS emails,
        count(nullif(len(socials), 0)) AS socials,
        count(brand.wikidata) AS "brand.wikidata",
        count(brand.names.primary) AS "brand.names.primary",
        count(list_max(list_transform(addresses, lambda a: a.freeform))) AS "addresses.freeform",
        count(opening_hours) AS opening_hours,
        count(wheelchair) AS wheelchair
    FROM published_places
    GROUP BY build_no, region
)
SELECT build_no, region, attribute, n_places, n_filled, 100 * n_filled / n_places AS percent
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (build_no, region, n_places)) INTO NAME attribute VALUE n_filled
)
