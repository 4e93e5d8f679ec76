-- uses: yearly_routes
SELECT
    start_year,
    row_number() OVER (
        PARTITION BY start_year ORDER BY num_trips DESC, start_station NULLS LAST, end_station NULLS LAST
    )::INT AS route_rank,
    * EXCLUDE (start_year)
FROM yearly_routes
QUALIFY route_rank <= 20
