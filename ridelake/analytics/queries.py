"""Analytics queries over the raw tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.analytics import estimates, fleet, network, places, riders, seasons
from ridelake.ingest.polls import build_station_versions
from ridelake.model.inputs import read_elements, read_flat_trips, read_polls, read_trips
from ridelake.model.stations import join_stations_to_regions
from ridelake.model.trips import ROUTE_COLUMNS
from ridelake.sources.store import TableStore


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow and balance range, to plan rebalancing."""
    return fleet.compute_daily_balance(read_flat_trips(spark, data_dir))


def station_dock_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily balance range with its capacity at the time, to identify dock shortages."""
    return fleet.compare_swing_to_capacity(
        read_flat_trips(spark, data_dir),
        build_station_versions(read_polls(spark, data_dir)),
    )


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and idle time per bike, to schedule maintenance and detect stranded bikes."""
    return fleet.compute_bike_utilization(read_flat_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bike relocations and their average idle time per station pair."""
    return fleet.find_relocations(read_flat_trips(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per day, to size the fleet."""
    return fleet.compute_daily_peak_concurrency(read_flat_trips(spark, data_dir))


def rider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ridership by membership type and age group."""
    return riders.summarize_rider_segments(read_flat_trips(spark, data_dir))


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rider retention by monthly cohort."""
    return riders.retention(read_flat_trips(spark, data_dir))


def linked_rider_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that share card or phone numbers, such as households and employers."""
    return riders.linked_accounts(read_flat_trips(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's weekly departures, moving average and year-over-year ratio."""
    return seasons.compute_weekly_trend(read_flat_trips(spark, data_dir))


def trip_midpoint_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which neighborhoods trips pass through, based on their midpoints."""
    return places.count_midpoints_by_neighborhood(
        read_trips(spark, data_dir, ROUTE_COLUMNS), read_elements(spark, data_dir)
    )


def nearest_stations(spark: SparkSession, data_dir: str, *, k: int = 3) -> DataFrame:
    """Find each station's nearest neighbors and count the trips to each."""
    stations = join_stations_to_regions(read_elements(spark, data_dir))
    return places.count_trips_to_neighbors(
        read_trips(spark, data_dir, ROUTE_COLUMNS), stations, k
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations with PageRank to show where bikes tend to end up."""
    return network.ranked_stations(read_flat_trips(spark, data_dir))


def shortest_ride_times(
    spark: SparkSession, data_dir: str, *, source: int | None = None
) -> DataFrame:
    """Compute shortest-path ride times over common routes from a source station (default: the busiest)."""
    return network.quickest_chains(read_flat_trips(spark, data_dir), source)


def station_communities(
    spark: SparkSession, data_dir: str, *, seed: int = 0
) -> DataFrame:
    """Cluster stations into service zones so that most rides start and end in the same zone."""
    return network.service_zones(read_flat_trips(spark, data_dir), seed)


def approx_distinct_riders(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Store rider sketches per station and month, then estimate distinct riders, including totals."""
    sketches = estimates.rider_sketches(read_flat_trips(spark, data_dir))
    return estimates.estimate_distinct_riders(
        TableStore(spark, store).replace(estimates.RIDER_SKETCHES, sketches)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 ride durations, per start station and overall."""
    return estimates.estimate_duration_quantiles(read_flat_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes (heavy hitters) in bounded memory."""
    return estimates.find_frequent_routes(read_flat_trips(spark, data_dir))
