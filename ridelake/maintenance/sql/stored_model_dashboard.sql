-- uses: cleaned = borough_dashboard(typed_trips: delete_orphan_trips)
SELECT * FROM cleaned
