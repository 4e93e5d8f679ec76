-- uses: yearly_routes
SELECT * EXCLUDE (start_year) FROM yearly_routes WHERE start_year = 2020
