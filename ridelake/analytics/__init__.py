"""Planning analytics: fleet usage, ridership, geospatial analysis, the route network and approximate aggregations."""
