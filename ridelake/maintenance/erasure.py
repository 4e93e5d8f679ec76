"""Erase the PII of inactive riders while retaining their trips."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.times import timestamp_ntz_literal
from ridelake.maintenance.typed_table import refresh_typed_table
from ridelake.model.paths import TRIP_DOCUMENTS
from ridelake.model.trips import TRIPS, parse_trips
from ridelake.model.views import TYPED_TRIPS
from ridelake.operators.lookup import Lookup
from ridelake.operators.rows import repartition_small_scan
from ridelake.session import run_concurrently, scratch_table
from ridelake.sources.store import TableStore, Transaction

TRIP_CHANGES = "trip_changes"
# Row ID column for each table that contains trip documents.
ROW_IDS = {TRIPS: "tripid", TRIP_CHANGES: "change_id"}

# Document fields that identify a rider. `None` marks a field to remove.
_PII_FIELDS = {
    "RIDER": {
        **dict.fromkeys(
            ["RIDERID", "FIRST_NAME", "LAST_NAME", "EMAIL", "GENDER", "DOB"]
        ),
        "PAYMENT": dict.fromkeys(["CC_TYPE", "CC_NUM", "PHONE_TYPE", "PHONE_NUM"]),
    }
}


def erase_riders(store: TableStore, cutoff: datetime | str) -> int:
    """Erase the PII of riders whose last trip started before `cutoff`, and return the number of those riders.

    The trips and change history are updated in one commit, and redacted rows are flagged as `erased`. The typed
    table is refreshed afterwards, and the copy used for path queries is dropped. Earlier store versions still
    reference the old files, which must be expired from storage to complete the erasure.
    """
    with store.transaction() as tables:
        names = [name for name in ROW_IDS if name in tables.tables]
        activity = run_concurrently(
            store.spark,
            [partial(_extract_rider_activity, tables, name) for name in names],
        )
        last_starts = (
            reduce(DataFrame.union, activity)
            .groupBy("riderid")
            .agg(F.max("starttime").alias("last_start"))
        )
        inactive = Lookup.of(
            last_starts.where(F.col("last_start") < timestamp_ntz_literal(cutoff))
        )
        for name, df in zip(names, activity):
            row_id = ROW_IDS[name]
            affected_ids = Lookup.of(
                inactive.join_to(
                    df, ["riderid"], "left_semi", spread_by=[row_id]
                ).select(row_id)
            )
            if not affected_ids.is_empty:
                tables.rewrite(
                    name,
                    affected_ids.rows,
                    partial(_erase_rider_rows, inactive=inactive, row_id=row_id),
                )
                tables.drop(TRIP_DOCUMENTS)
    if TYPED_TRIPS in tables.tables:
        refresh_typed_table(store)
    return inactive.num_rows


def was_erased(df: DataFrame) -> Column:
    """Return a boolean column indicating whether each row has been redacted by any erasure run."""
    return F.col("erased").eqNullSafe(True) if "erased" in df.columns else F.lit(False)


def _extract_rider_activity(tables: Transaction, name: str) -> DataFrame:
    documents = repartition_small_scan(
        tables.read(name).select(ROW_IDS[name], "v"), ROW_IDS[name]
    )
    return scratch_table(
        parse_trips(documents, ["riderid", "starttime"]).where("riderid IS NOT NULL")
    )


def _erase_rider_rows(stored: DataFrame, inactive: Lookup, row_id: str) -> DataFrame:
    parsed = parse_trips(
        repartition_small_scan(stored, row_id), ["riderid"], keep_document=True
    )
    is_inactive = F.isnotnull("last_start")
    updates = {
        "v": F.coalesce(_build_pii_redactor()(F.when(is_inactive, F.col("v"))), "v"),
        "erased": is_inactive | was_erased(stored),
    }
    joined = inactive.join_to(parsed, ["riderid"], "left", spread_by=[row_id])
    return joined.withColumns(updates).drop("riderid", "last_start")


def _build_pii_redactor() -> Callable[[Column], Column]:
    """Build a UDF that removes PII fields from raw JSON text.

    The text is edited directly because parsing and reserializing it would reformat numbers and merge duplicate keys.
    """

    def remove_fields(text: str, pii_fields: dict) -> str:
        decode = json.JSONDecoder().raw_decode
        match_separators = re.compile(r"[\s,:]*").match
        retained, position = [], text.index("{") + 1
        while text[key_start := match_separators(text, position).end()] != "}":
            key, position = decode(text, key_start)
            value_start = match_separators(text, position).end()
            value, position = decode(text, value_start)
            if pii_fields.get(key) and isinstance(value, dict):
                retained.append(
                    text[key_start:value_start]
                    + remove_fields(text[value_start:position], pii_fields[key])
                )
            elif pii_fields.get(key, True):
                retained.append(text[key_start:position])
        return "{" + ",".join(retained) + "}"

    @F.arrow_udf("string")
    def redact_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and remove_fields(text, _PII_FIELDS) for text in texts.to_pylist()],
            pa.string(),
        )

    return redact_pii
