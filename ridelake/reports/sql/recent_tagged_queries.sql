-- As of noon on 2021-12-31.
WITH newest AS (
    SELECT *
    FROM query_log
    WHERE user_name = 'JANE' AND start_time BETWEEN TIMESTAMP '2021-12-31 11:00:00' AND TIMESTAMP '2021-12-31 12:00:00'
    ORDER BY start_time DESC, query_id DESC
    LIMIT 500
)
SELECT * FROM newest WHERE query_tag = 'QueryFromTableau'
