"""The model as stacked views: `typed_trips`, `trips_with_stations` and `trips_with_weather`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import Years
from ridelake.model.enrichment import with_stations, with_weather
from ridelake.model.masking import (
    ROLE_IS_TRUSTED,
    TRUSTED_ROLES,
    register_masked_view,
    mask_for_role,
    switch_role,
)
from ridelake.model.stations import FEED_ELEMENTS, STATIONS
from ridelake.model.trips import (
    ROUTE_COLUMNS,
    TRIPS,
    TYPED_COLUMNS,
    prefilter_by_stations,
    prefilter_by_years,
    parse_trips,
)
from ridelake.model.weather import DAILY_WEATHER
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import sample_rows, repartition_small_scan
from ridelake.sources.store import Snapshot
from ridelake.sources.tables import expose

TYPED_TRIPS = "typed_trips"
TRIPS_WITH_STATIONS = "trips_with_stations"
TRIPS_WITH_WEATHER = "trips_with_weather"
DIMENSIONS = (FEED_ELEMENTS, STATIONS, DAILY_WEATHER)

# Metadata key for the store version that the typed table was built from.
TYPED_AS_OF_NOTE = "typed_trips_as_of_version"

# Above this many IDs, substring prefiltering is slower than parsing the document.
_MAX_SEARCHED_IDS = 10


@dataclass(frozen=True)
class TripModel:
    """The trip fact table and its dimensions.

    `trips` has `tripid` and either the document column `v` or the typed columns.
    """

    trips: DataFrame
    stations: Lookup | None = None
    weather: Lookup | None = None

    @classmethod
    def stored_in(cls, snapshot: Snapshot, trip_table: str | None = None) -> TripModel:
        """Load the model from a store snapshot. `trip_table` defaults to the result of `resolve_trip_table`."""
        stations, weather = (
            Lookup.of_stored(snapshot.read(name)) if name in snapshot.tables else None
            for name in (STATIONS, DAILY_WEATHER)
        )
        return cls(
            snapshot.read(trip_table or resolve_trip_table(snapshot)), stations, weather
        )

    def typed(
        self,
        role: str | None,
        columns: Sequence[str] = TYPED_COLUMNS,
        years: Years = None,
    ) -> DataFrame:
        """Return `tripid` and the given typed columns, masked for `role`.

        `years` is a best-effort prefilter that drops most documents from other years before parsing.
        """
        if "v" not in self.trips.columns:
            return mask_for_role(self.trips.select("tripid", *columns), role)
        documents = repartition_small_scan(self.trips.select("tripid", "v"), "tripid")
        return mask_for_role(
            parse_trips(prefilter_by_years(documents, years), columns), role
        )

    def enriched(
        self,
        role: str | None,
        columns: Sequence[str] = TYPED_COLUMNS,
        years: Years = None,
    ) -> DataFrame:
        """Return `typed` output with station IDs and all available dimensions, excluding neighborhood geometry."""
        required_columns = [
            name for name in TYPED_COLUMNS if name in (*ROUTE_COLUMNS, *columns)
        ]
        model_without_shapes = replace(
            self, stations=self.stations and self.stations.drop("nhood_geo")
        )
        *_, enriched_df = model_without_shapes._views_over(
            self.typed(role, required_columns, years)
        ).values()
        return enriched_df

    def views(self, role: str | None) -> dict[str, DataFrame]:
        """Return the available views, from least to most enriched. Only `typed_trips` has the rider ID and name."""
        return self._views_over(self.typed(role))

    def expose(self, role: str | None) -> None:
        """Register the masked temp views and activate `role`. Use `switch_role` to change it for all views."""
        unmasked_df = self.trips
        if "v" in unmasked_df.columns:
            unmasked_df = parse_trips(
                repartition_small_scan(unmasked_df.select("tripid", "v"), "tripid"),
                lazily=True,
            )
        switch_role(unmasked_df.sparkSession, role)
        for name, view in self._views_over(unmasked_df).items():
            register_masked_view(view, name)

    def sampled(self, size: int, seed: int = 0) -> TripModel:
        """Return a model with a uniform sample of exactly `size` trips. Only the sampled documents are parsed."""
        return replace(self, trips=sample_rows(self.trips, size, "tripid", seed))

    def around_station(self, name: str) -> TripModel:
        """Return a model that drops most documents unrelated to the named station before parsing."""
        matching_stations = self.stations.rows.where(
            (F.col("station_name") == name) & F.col("station_id").isNotNull()
        )
        rows = matching_stations.select("station_id").take(_MAX_SEARCHED_IDS + 1)
        if "v" not in self.trips.columns or len(rows) > _MAX_SEARCHED_IDS:
            return self
        return replace(
            self,
            trips=prefilter_by_stations(self.trips, {row.station_id for row in rows}),
        )

    def _views_over(self, typed_df: DataFrame) -> dict[str, DataFrame]:
        views = {TYPED_TRIPS: typed_df}
        if self.stations is not None:
            views[TRIPS_WITH_STATIONS] = with_stations(
                views[TYPED_TRIPS].drop("riderid", "rider_name"), self.stations
            )
            if self.weather is not None:
                views[TRIPS_WITH_WEATHER] = with_weather(
                    views[TRIPS_WITH_STATIONS], self.weather
                )
        return views


def resolve_trip_table(snapshot: Snapshot) -> str:
    """Choose the typed table to avoid parsing, falling back to the raw table if the typed one is missing or stale."""
    if TYPED_TRIPS not in snapshot.tables:
        return TRIPS
    if TRIPS not in snapshot.tables:
        return TYPED_TRIPS
    source_snapshot = snapshot.earlier(snapshot.notes.get(TYPED_AS_OF_NOTE, 0))
    return TYPED_TRIPS if snapshot.unchanged_since(TRIPS, source_snapshot) else TRIPS


def register_store_views(
    snapshot: Snapshot, role: str | None, trip_table: str | None = None
) -> None:
    """Register temp views for the model and its dimensions. Raw documents are exposed only to trusted roles."""
    model = TripModel.stored_in(snapshot, trip_table)
    model.expose(role)
    for name in set(snapshot.tables) & set(DIMENSIONS):
        expose(snapshot.read(name), name)
    spark = model.trips.sparkSession
    internal_view = f"_{TRIPS}_for_any_role"
    if role in TRUSTED_ROLES and TRIPS in snapshot.tables:
        expose(snapshot.read(TRIPS), internal_view)
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {TRIPS} AS SELECT * FROM {internal_view} WHERE {ROLE_IS_TRUSTED}"
        )
    else:
        for name in (TRIPS, internal_view):
            spark.catalog.dropTempView(name)
