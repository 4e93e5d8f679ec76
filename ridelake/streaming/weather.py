"""Incremental updates to the city's daily weather from the provider's stream of new and corrected readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.maintenance.weather import upsert_readings
from ridelake.model.weather import (
    CITY_POSTAL_CODES,
    CITY_STATE,
    DAILY_WEATHER,
    MEASURES,
    city_readings,
    aggregate_city_weather,
)
from ridelake.operators.lookup import Lookup
from ridelake.sources.store import TableStore, Transaction
from ridelake.sources.upserts import replace_matching
from ridelake.streaming.runner import StreamJob

CITY_READINGS = "city_readings"


def follow_weather(
    history: DataFrame,
    updates: DataFrame,
    store: TableStore,
    postal_codes: Sequence[str] = CITY_POSTAL_CODES,
    state: str = CITY_STATE,
) -> StreamJob:
    """Upsert updates into the city's readings and recompute the daily aggregates for the affected dates.

    The readings are stored because a correction replaces a postal code's contribution to a mean instead of adding one.
    """

    def aggregate_daily(readings: DataFrame) -> DataFrame:
        return aggregate_city_weather(
            readings,
            [*MEASURES, "num_readings"],
            postal_codes=postal_codes,
            state=state,
        )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        affected_dates = Lookup.of(
            batch_df.selectExpr("date_valid_std AS observation_date").distinct()
        )
        if not affected_dates.is_empty:
            upsert_readings(txn, batch_df, CITY_READINGS)
            readings = txn.read(CITY_READINGS).withColumn(
                "observation_date", F.col("date_valid_std")
            )
            daily_weather = aggregate_daily(
                affected_dates.join_to(readings, ["observation_date"], "left_semi")
            )
            replace_matching(txn, DAILY_WEATHER, affected_dates, daily_weather)

    with store.transaction() as init_txn:
        if CITY_READINGS not in init_txn.tables:
            init_txn.replace_all(
                {
                    CITY_READINGS: city_readings(history, postal_codes),
                    DAILY_WEATHER: aggregate_daily(history),
                }
            )
    return StreamJob(
        "follow_weather", city_readings(updates, postal_codes), store, process_batch
    )
