"""The data model: typed trips, stations, daily weather, and the views that join them."""
