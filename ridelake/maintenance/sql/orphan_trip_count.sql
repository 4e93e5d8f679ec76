-- uses: orphan_rows
SELECT count(*) AS num_trips, count(DISTINCT tripid) AS distinct_trips FROM orphan_rows
