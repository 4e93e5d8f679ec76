-- uses: trip_versions
SELECT version AS tripid, v FROM trip_versions
