"""Edge-case rows to append to the sample tables. All people, numbers and malformed documents are synthetic."""

from __future__ import annotations

import json
import math
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, document, make_flat_trip, make_square_ring, station

FIRST_ID = 8_000_000_000

# DST transitions in New York skipped 02:00 to 03:00 on 2020-03-08 and repeated 01:00 to 02:00 on 2020-11-01.
_JOURNEYS = [
    ("2020-03-08 01:50:00", "2020-03-08 02:10:00", 500, 900_001),
    ("2020-03-08 02:30:59.999", "2020-03-08 03:05:00", 900_001, 500),
    ("2020-11-01 01:30:00", "2020-11-01 02:30:00.5", 500, 900_002),
    ("2019-12-31 23:59:59.999999", "2020-01-01 00:00:00", 900_002, 900_002),
    ("2020-01-01T00:00:00", "2020-01-04T00:00:00", 900_003, 900_001),
    ("2020-02-29 12:00:00", "2020-02-29 11:57:30", 900_001, 900_004),
    ("2021-06-14 00:00:00", "2021-06-14 00:00:00", 900_001, 900_002),
    ("2021-12-31 23:30:00", None, 900_005, None),
    (None, "2021-01-01 00:00:00", -7, 2**62),
    ("1969-12-31 23:59:30", "1970-01-01 00:00:10", 900_006, 500),
]
_DOCUMENTS = [
    *(
        document(*trip, BIKE={"BIKEID": "odd", "BIKE_TYPE": "ebike"})
        for trip in _JOURNEYS * 2
    ),
    document(
        "2020-02-30 10:00:00",
        "2020-01-01 24:00:00",
        "0500",
        500.0,
        BIKE="none",
        RIDER={"DOB": "1990/13/01"},
    ),
    document(
        "2020-05-05 10:00:00Z",
        "2020-05-05",
        " 500",
        "+500",
        BIKE=[1],
        RIDER={"RIDERID": 2**64, "GENDER": 1},
    ),
    '{"STARTTIME": "\\u0032020-05-05 10:00:00", "START_STATION_ID": "\\u003500", "END_STATION_ID": 900001}',
    '{"a.b": 1, "a": {"b": 2, "": {"`c>, d": {"e": {"f": {"g": [{"h": null}]}}}}}, "A": true}',
    '{"STARTTIME": "2020-05-05 10:00:00"} trailing text',
    '{"STARTTIME": "2020-05-05 10:00:00"}{"STARTTIME": "2020-05-05 10:00:00"}',
    '[{"STARTTIME": "2020-05-05 10:00:00"}]',
    "{'STARTTIME': '2020-05-05 10:00:00'}",
    '{"STARTTIME": "2020-05-05 10:00:00", "BIKE": {',
    "",
    None,
]
_STATIONS = [
    station(900_001, "Twice", 10.5, 10.5, capacity=12.0, rental_methods=[]),
    station("900001", "Twice again", 10.5, 10.25, capacity="12", rental_methods="KEY"),
    station(900_002, "In a hole", 12, 12),
    station(900_003, None, 10, 11),
    station(900_004, "", None, 11),
    station(900_005, "No region", region_id="none"),
    station("dock", "No id", 13.5, 13.5),
    None,
    7,
]
_SHAPES = {
    "Ring": {
        "type": "Polygon",
        "coordinates": [make_square_ring(10, 10, 4), make_square_ring(11, 11, 2)],
    },
    "Two parts": {
        "type": "MultiPolygon",
        "coordinates": [
            [make_square_ring(10, 10, 1)[::-1]],
            [make_square_ring(13, 13, 1)],
        ],
    },
    "A point": {"type": "Point", "coordinates": [10.5, 10.5]},
    "Nowhere": None,
}


def _make_feed_rows() -> list[dict]:
    features = [
        {"properties": {"neighborhood": name}, "geometry": shape}
        for name, shape in _SHAPES.items()
    ]
    payloads = [
        (
            "region",
            json.dumps(
                {
                    "data": {
                        "regions": [{"region_id": 1, "name": "Odd"}, {"name": "No id"}]
                    }
                }
            ),
        ),
        ("station", json.dumps({"data": {"stations": _STATIONS}})),
        ("neighborhood", json.dumps({"features": features})),
        ("Station", json.dumps({"data": {"stations": _STATIONS}})),
        ("station", json.dumps({"data": {"stations": _STATIONS[0]}})),
        ("station", json.dumps({"data": {"stations": _STATIONS}})[:-1]),
    ]
    return [
        {
            "feed_url": f"https://odd.example/{index} ü+%.json",
            "feed_type": feed_type,
            "payload": payload,
        }
        for index, (feed_type, payload) in enumerate(payloads)
    ]


def _make_poll_rows() -> list[dict]:
    polls = [
        ("2020-03-08 02:15:00", [station(900_001, "First")]),
        ("2020-03-08 03:10:00", _STATIONS),
        ("2020-03-08 03:10:00", [station(900_001, None), station(900_006, "Retired")]),
        ("2020-09-01 00:00:00", [station(900_001, "First")]),
        ("2021-01-01 00:00:00", []),
        ("2021-01-01 00:00:00", {"station_id": 900_001}),
    ]
    return [
        {
            "poll_id": FIRST_ID + index,
            "feed_url": "https://odd.example/poll",
            "fetched_at": at(fetched_at),
            "payload": json.dumps({"response": {"data": {"stations": stations}}}),
        }
        for index, (fetched_at, stations) in enumerate(polls)
    ]


def _make_change_rows() -> list[dict]:
    updated_document = document(
        "2021-03-14 02:30:00", "2021-03-14 03:30:00", 900_001, 500
    )
    changes = [
        (60, "DELETE", 0, None),
        (10, "INSERT", 1, updated_document),
        (10, "DELETE", 1, _DOCUMENTS[1]),
        (60, "DELETE", 1, updated_document),
        (30, "DELETE", 2, None),
        (60, "DELETE", 2, None),
        (61, "INSERT", 3, None),
        (5, "insert", 4, updated_document),
        (
            7,
            "INSERT",
            5,
            json.dumps(json.loads(_DOCUMENTS[5]), sort_keys=True, indent=2),
        ),
        (60, "DELETE", 1_000_000, None),
    ]
    return [
        {
            "change_id": FIRST_ID + index,
            "batch_no": batch_no,
            "change_kind": change_kind,
            "is_update": False,
            "tripid": FIRST_ID + trip_offset,
            "v": payload,
        }
        for index, (batch_no, change_kind, trip_offset, payload) in enumerate(changes)
    ]


def _make_weather_rows() -> list[dict]:
    readings = [
        ("US", 68, math.nan),
        ("US", 68, -math.inf),
        ("XX", 68, 31.9),
        ("us ", 69, 32.522),
    ]
    return [
        {
            "postal_code": "10257",
            "country": country,
            "date_valid_std": date(2020, 3, 8),
            "doy_std": day_of_year,
            "avg_temperature_air_2m_f": value,
            "tot_precipitation_in": value,
            "avg_wind_speed_100m_mph": value,
        }
        for country, day_of_year, value in readings
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    trips = [
        make_flat_trip(*trip, bikeid="odd", riderid=FIRST_ID, payment_type=' "a|b"')
        for trip in _JOURNEYS
    ]
    update_fields = {"published_at": at("2020-03-08 02:30:00")}
    return {
        "trips": [
            {"tripid": FIRST_ID + index, "v": payload}
            for index, payload in enumerate(_DOCUMENTS)
        ],
        "flat_trips": [
            *trips * 3,
            {},
            {},
            trips[0] | {"first_name": "Ida"},
            trips[0] | {"last_name": "Ida"},
        ],
        "feeds": _make_feed_rows(),
        "station_polls": _make_poll_rows() * 2,
        "trip_changes": _make_change_rows() * 2,
        "history_day": _make_weather_rows(),
        "weather_updates": [
            row | update_fields | {"update_id": FIRST_ID - n}
            for n, row in enumerate(_make_weather_rows()[:3])
        ],
        "query_log": [
            {
                "query_id": FIRST_ID,
                "start_time": at("2021-12-31 11:00:00"),
                "user_name": "JANE",
            }
        ],
    }


def copy_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy a directory of Parquet tables, appending the edge-case rows."""
    rows_by_table = _make_edge_case_rows()
    for path in source.glob("*.parquet"):
        source_table = pq.read_table(path)
        edge_case_table = pa.Table.from_pylist(
            rows_by_table.get(path.stem, []), source_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]), target / path.name
        )
    return str(target)
