-- The elements of each feed's array.
SELECT
    feed_url,
    feed_type,
    unnest(elements) AS v,
    generate_subscripts(elements, 1) - 1 AS element_no
FROM (
    SELECT *, CASE feed_type
        WHEN 'region' THEN json_extract(document, '$.data.regions[*]')
        WHEN 'station' THEN json_extract(document, '$.data.stations[*]')
        WHEN 'neighborhood' THEN json_extract(document, '$.features[*]')
    END AS elements
    FROM (SELECT feed_url, feed_type, CASE WHEN json_valid(payload) THEN payload END AS document FROM feeds)
)
