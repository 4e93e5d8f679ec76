"""Combine all borough dashboard tiles into a single DataFrame."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import Years, in_years
from ridelake.model.masking import ANALYST
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.model.views import TripModel
from ridelake.reports.boroughs import (
    hours_by_borough,
    stations_by_borough,
    weekdays_by_borough,
)
from ridelake.reports.volumes import count_trips
from ridelake.reports.weather import volume_and_temperature

_COLUMNS = ("tile", "label", "borough", "num_trips", "scaled_trips", "scaled_temp")


def build_dashboard_tiles(
    model: TripModel, years: Years = None, grain: str = "day"
) -> DataFrame:
    """Union all tiles, tagging each row with its `tile` and its dimension value as `label`. Missing columns are null."""
    trips = model.typed(ANALYST, ["starttime", *ROUTE_COLUMNS], years)
    enriched = model.enriched(ANALYST, ["starttime"], years)
    timeline = volume_and_temperature(enriched, [grain], years)
    timeline = timeline.withColumnsRenamed(
        {"num_trips": "scaled_trips", "avg_temp": "scaled_temp"}
    )
    tiles = {
        "total_trips_in_years": (
            count_trips(enriched.where(in_years("starttime", years))),
            "NULL",
        ),
        "start_station_boroughs": (
            stations_by_borough(trips, model.stations, "start", years),
            "start_station",
        ),
        "end_station_boroughs": (
            stations_by_borough(trips, model.stations, "end", years),
            "end_station",
        ),
        "weekday_by_borough": (
            weekdays_by_borough(trips, model.stations, years),
            "week_day",
        ),
        "hour_by_borough": (
            hours_by_borough(trips, model.stations, years),
            "hour_of_day",
        ),
        "trips_vs_temperature": (
            timeline,
            "bucket" if grain == "hour" else "date(bucket)",
        ),
    }
    tile_dfs = [
        df.withColumns(
            {"tile": F.lit(tile), "label": F.expr(label_expr).cast("string")}
        )
        for tile, (df, label_expr) in tiles.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tile_dfs
    ).select(*_COLUMNS)
