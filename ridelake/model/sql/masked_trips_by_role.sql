-- uses: typed_trips, masked_trips
SELECT 'DBA' AS viewer_role, * FROM typed_trips
UNION ALL
SELECT 'DEV', * FROM masked_trips
