"""The station dimension, built from region, station and neighborhood feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions import geo
from ridelake.functions.documents import (
    extract_array,
    extract_integer,
    extract_number,
    parse_document,
    extract_text,
)
from ridelake.operators.spatial_join import ShapeIndex

FEED_ELEMENTS = "feed_elements"
STATIONS = "stations"

# JSON paths to each feed type's array and to the field that identifies its elements.
ARRAY_PATHS = {
    "region": "data.regions",
    "station": "data.stations",
    "neighborhood": "features",
}
LABEL_PATHS = {
    "region": "region_id",
    "station": "station_id",
    "neighborhood": "properties.neighborhood",
}

_ELEMENT_KEY = ["feed_url", "element_no"]


def feed_elements(
    feeds: DataFrame, array_paths: Mapping[str, str] = ARRAY_PATHS
) -> DataFrame:
    """Explode feeds into one row per array element: `feed_url`, `feed_type`, `element_no` and the variant `v`.

    Feeds with an unknown type, a malformed payload or no array at the expected path produce no rows.
    """
    feed_type = F.col("feed_type")
    arrays = [
        F.when(feed_type == name, extract_array("document", f"$.{path}"))
        for name, path in array_paths.items()
    ]
    return (
        feeds.where(feed_type.isin(*array_paths))
        .withColumn("document", parse_document(feeds.sparkSession, "payload"))
        .select(
            "feed_url",
            "feed_type",
            F.posexplode(F.coalesce(*arrays)).alias("element_no", "v"),
        )
    )


def element_label() -> Column:
    """Return the ID or name of a feed element as a string."""
    feed_type = F.col("feed_type")
    return F.coalesce(
        *[
            F.when(feed_type == name, extract_text("v", f"$.{path}"))
            for name, path in LABEL_PATHS.items()
        ]
    )


def get_listed_station_ids(elements: DataFrame) -> DataFrame:
    """Return the distinct `station_id` values in the feeds, including stations without a known region."""
    stations = elements.where("feed_type = 'station'")
    return stations.select(
        extract_integer("v", "$.station_id").alias("station_id")
    ).distinct()


def extract_neighborhoods(elements: DataFrame) -> DataFrame:
    """Extract each neighborhood's name, borough and geometry, along with its feed element key."""
    return elements.where("feed_type = 'neighborhood'").select(
        *_ELEMENT_KEY,
        extract_text("v", "$.properties.neighborhood").alias("nhood_name"),
        extract_text("v", "$.properties.borough").alias("borough_name"),
        geo.to_shape("v", "$.geometry").alias("nhood_geo"),
    )


def join_stations_to_regions(elements: DataFrame) -> DataFrame:
    """Join stations to their region names. Stations without a matching region are dropped."""
    region_id = extract_integer("v", "$.region_id").alias("region_id")
    regions = elements.where("feed_type = 'region'").select(
        region_id, extract_text("v", "$.name").alias("region_name")
    )
    stations = elements.where("feed_type = 'station'").select(
        extract_integer("v", "$.station_id").alias("station_id"),
        extract_text("v", "$.name").alias("station_name"),
        extract_number("v", "$.lat").alias("station_lat"),
        extract_number("v", "$.lon").alias("station_lon"),
        extract_integer("v", "$.capacity").alias("station_capacity"),
        extract_text("v", "$.station_type").alias("station_type"),
        F.array_join(
            F.try_variant_get("v", "$.rental_methods", "array<string>"), ","
        ).alias("rental_methods"),
        region_id,
    )
    return stations.join(regions, "region_id").select(
        "station_id",
        "station_name",
        "station_lat",
        "station_lon",
        geo.point("station_lon", "station_lat").alias("station_geo"),
        "station_type",
        "station_capacity",
        "rental_methods",
        "region_name",
    )


def build_neighborhood_index(elements: DataFrame) -> ShapeIndex:
    """Build a spatial index of neighborhoods for point-in-polygon joins."""
    return ShapeIndex.of(extract_neighborhoods(elements), "nhood_geo")


def build_station_table(
    elements: DataFrame, *, with_shapes: bool = True, areas: ShapeIndex | None = None
) -> DataFrame:
    """Join each station to its region and the neighborhood that contains it.

    Stations outside all neighborhoods are kept, and those in several get one row per match. Set `with_shapes=False`
    to omit `nhood_geo` and skip a join. Pass `areas` to reuse an index from `build_neighborhood_index`.
    """
    stations = (areas or build_neighborhood_index(elements)).join_to(
        join_stations_to_regions(elements), "station_geo"
    )
    if with_shapes:
        stations = stations.join(
            extract_neighborhoods(elements).select(*_ELEMENT_KEY, "nhood_geo"),
            _ELEMENT_KEY,
            "left",
        )
    return stations.drop(*_ELEMENT_KEY)


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Deduplicate to one `station_geo` per `station_id`, keeping the lowest latitude, then the lowest longitude."""
    valid_stations = stations.where(
        "station_id IS NOT NULL AND station_geo IS NOT NULL"
    )
    return valid_stations.groupBy("station_id").agg(
        F.min_by("station_geo", F.struct("station_lat", "station_lon")).alias(
            "station_geo"
        )
    )
