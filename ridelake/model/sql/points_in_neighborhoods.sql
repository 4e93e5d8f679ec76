-- The neighborhoods around each position in a table `points` with x and y, by ray casting against all edges.
-- uses: neighborhood_edges
WITH met AS (
    SELECT *, (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) AS side
    FROM (SELECT DISTINCT x, y FROM points)
    JOIN neighborhood_edges ON y >= least(y1, y2) AND y <= greatest(y1, y2)
), rings AS (
    SELECT
        x, y, shape, nhood_name, borough_name, part, ring,
        count(*) FILTER (WHERE (y1 <= y AND y < y2 AND side > 0) OR (y2 <= y AND y < y1 AND side < 0)) % 2 = 1 AS around,
        bool_or(side = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touched
    FROM met
    GROUP BY ALL
), parts AS (
    SELECT
        x, y, shape, nhood_name, borough_name, part,
        bool_or(around AND ring = 1) AND NOT bool_or(around AND ring > 1) AS inside,
        bool_or(touched) AS touched
    FROM rings
    GROUP BY ALL
)
SELECT x, y, shape, nhood_name, borough_name FROM parts GROUP BY ALL HAVING bool_or(inside) AND NOT bool_or(touched)
