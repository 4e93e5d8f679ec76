-- One row per edge of each neighborhood. Ring 1 of a part is its outside, and the others are holes.
-- uses: feed_elements
WITH shapes AS (
    SELECT
        feed_url || '#' || element_no AS shape,
        v ->> '$.properties.neighborhood' AS nhood_name,
        v ->> '$.properties.borough' AS borough_name,
        CASE v ->> '$.geometry.type'
            WHEN 'Polygon' THEN [try_cast(json_extract(v, '$.geometry.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN try_cast(json_extract(v, '$.geometry.coordinates') AS DOUBLE[][][][])
        END AS polygons
    FROM feed_elements
    WHERE feed_type = 'neighborhood'
), parts AS (
    SELECT * EXCLUDE (polygons), generate_subscripts(polygons, 1) AS part, unnest(polygons) AS polygon FROM shapes
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring, unnest(polygon) AS vertices FROM parts
), ends AS (
    SELECT * EXCLUDE (vertices), unnest(vertices) AS a, unnest(vertices[2:] || vertices[:1]) AS b FROM rings
)
SELECT * EXCLUDE (a, b), a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
