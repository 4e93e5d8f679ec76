"""Serialize flat trips as nested JSON documents. Keys are the uppercase column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.model.trips import JOURNEY_COLUMNS

# JSON writer options for trip documents: set the timestamp and date formats, and omit null fields.
DOCUMENT_FORMAT = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy/MM/dd",
    "ignoreNullFields": "true",
}

_BIKE_FIELDS = ("BIKEID", "BIKE_TYPE")
_RIDER_FIELDS = (
    "RIDERID",
    "FIRST_NAME",
    "LAST_NAME",
    "EMAIL",
    "GENDER",
    "MEMBER_TYPE",
    "DOB",
)
_PHONE_FIELDS = ("PHONE_TYPE", "PHONE_NUM")
_CARD_FIELDS = ("CC_TYPE", "CC_NUM")


def paid_by_phone() -> Column:
    """Return true for app payments, whose `payment_type` starts with 'a'. All others are treated as card payments."""
    return F.col("payment_type").startswith("a").eqNullSafe(True)


def nest_trips(flat_trips: DataFrame) -> DataFrame:
    """Convert flat trips to the nested document schema, with one column per top-level field.

    Unused payment fields are set to null so that `DOCUMENT_FORMAT` omits them. The keys therefore vary by row.
    """
    is_phone = paid_by_phone()
    payment = F.struct(
        F.when(is_phone, "phone").otherwise("ccard").alias("TYPE"),
        *[F.when(is_phone, F.col(key.lower())).alias(key) for key in _PHONE_FIELDS],
        *[F.when(~is_phone, F.col(key.lower())).alias(key) for key in _CARD_FIELDS],
    )
    return flat_trips.select(
        *_to_document_fields(JOURNEY_COLUMNS),
        F.struct(*_to_document_fields(_BIKE_FIELDS)).alias("BIKE"),
        F.struct(*_to_document_fields(_RIDER_FIELDS), payment.alias("PAYMENT")).alias(
            "RIDER"
        ),
    )


def trip_documents(flat_trips: DataFrame) -> DataFrame:
    """Serialize each flat trip to a JSON document in column `v`."""
    return nest_trips(flat_trips).select(
        F.to_json(F.struct("*"), DOCUMENT_FORMAT).alias("v")
    )


def with_serialization_details(documents: DataFrame) -> DataFrame:
    """Parse `trip_documents` output to show how times and names were serialized and which keys are present."""
    payment_keys = ("TYPE", *_PHONE_FIELDS, *_CARD_FIELDS)
    rider_ddl, payment_ddl = (
        ", ".join(f"{key} string" for key in keys)
        for keys in (_RIDER_FIELDS, payment_keys)
    )
    trip = F.from_json(
        "v",
        f"STARTTIME string, RIDER struct<{rider_ddl}, PAYMENT struct<{payment_ddl}>>",
    )
    return documents.withColumn("trip", trip).select(
        "v",
        F.col("trip.STARTTIME").alias("start_text"),
        F.col("trip.RIDER.DOB").alias("dob_text"),
        F.col("trip.RIDER.LAST_NAME").alias("last_name"),
        F.col("trip.RIDER.PAYMENT.TYPE").alias("payment"),
        _present_keys("trip.RIDER", (*_RIDER_FIELDS, "PAYMENT")).alias("rider_keys"),
        _present_keys("trip.RIDER.PAYMENT", payment_keys).alias("payment_keys"),
    )


def _to_document_fields(keys: Iterable[str]) -> list[Column]:
    return [F.col(key.lower()).alias(key.upper()) for key in keys]


def _present_keys(parent: str, keys: Iterable[str]) -> Column:
    return F.concat_ws(
        ",",
        *[F.expr(f"if({parent}.{key} IS NULL, NULL, '{key}')") for key in sorted(keys)],
    )
